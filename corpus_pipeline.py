"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve their input
columns. Stages accept empty tables, nulls in any column and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, coalesce, col, crc32, lit

from tabwright.execution import new_scratch_path
from tabwright.llm.decontamination import drop_contaminated
from tabwright.llm.near_dedup import drop_near_duplicates
from tabwright.llm.packing import split_into_pieces, pack_pieces
from tabwright.llm.quality import drop_low_quality
from tabwright.llm.queries import DOCUMENT_END_ID, SUBWORD_TOKENIZER
from tabwright.llm.secret_scan import redact_secrets
from tabwright.llm.subwords import get_tokenizer_path
from tabwright.session import build_session
from tabwright.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality ranker. Keep all if there are no usable labels."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster. Texts with no words never match."""
    return drop_near_duplicates(docs, similarity=0.8, shingle_words=5)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and adjust ``n_chars`` by the change in length. No rows are dropped."""
    text_length = coalesce(char_length("text"), lit(0))
    n_chars = col("n_chars")
    redacted_df = redact_secrets(docs.withColumn("n_chars", n_chars - text_length))
    return redacted_df.withColumn("n_chars", n_chars + text_length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a sequence."""
    pieces_df = split_into_pieces(
        docs, get_tokenizer_path(SUBWORD_TOKENIZER), DOCUMENT_END_ID
    )
    return pack_pieces(pieces_df).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces.

    Each stage writes Parquet under ``output_dir`` (by default a new directory in
    ``spark.checkpoint.dir``), which the next stage reads. Existing results are never overwritten.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the result of each stage")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables, args.output)


if __name__ == "__main__":
    main()
