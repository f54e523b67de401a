"""Queries that apply each corpus operator to the full tables in a data directory.

The queries return digests instead of long texts and token lists so that two runs can be compared
row by row. Call the operators directly for the full output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tabwright.llm.decontamination import find_overlaps
from tabwright.llm.embedding_dedup import find_embedding_duplicate_groups
from tabwright.llm.lm.scoring import score_documents
from tabwright.llm.near_dedup import find_near_duplicate_groups
from tabwright.llm.packing import split_into_pieces, pack_pieces
from tabwright.llm.quality import score_quality
from tabwright.llm.repeats.substrings import remove_repeated_words
from tabwright.llm.repeats.suffixes import remove_repeated_bytes
from tabwright.llm.subwords import get_tokenizer_path
from tabwright.llm.token_counts import count_tokens
from tabwright.sources.tables import read_table

SUBWORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
DOCUMENT_END_ID = 1


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _sha256(value: Column | str, name: str) -> Column:
    return sha2(value, 256).alias(name)


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the fold held out from training."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position after packing into 2,048-token sequences."""
    docs = _read_documents(spark, data_dir)
    pieces = split_into_pieces(
        docs, get_tokenizer_path(SUBWORD_TOKENIZER), DOCUMENT_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    overlaps = find_overlaps(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ","), "items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 20-word spans seen earlier in the corpus."""
    cleaned = remove_repeated_words(_read_documents(spark, data_dir), window=20)
    normalized_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text, "kept_sha256")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings seen in earlier documents."""
    return remove_repeated_bytes(_read_documents(spark, data_dir), length=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        _sha256("kept", "kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the attention and word-count models.

    Both models are trained on six sevenths of the documents.
    """
    docs = _read_documents(spark, data_dir)
    is_training = ~_is_held_out(7)
    scored = score_documents(docs, is_training, get_tokenizer_path(SUBWORD_TOKENIZER))
    return scored.select(
        "doc_id",
        _is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and the tokens in its highest-scoring segmentation."""
    return count_tokens(
        _read_documents(spark, data_dir), get_tokenizer_path(PIECE_VOCABULARY)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), similarity=0.85
    ).drop("key")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's matches and group within its label, at a cosine threshold of 0.93."""
    return find_embedding_duplicate_groups(
        read_table(spark, data_dir, "embeddings"), cosine=0.93
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on three quarters of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(4))
    return score_quality(_read_documents(spark, data_dir), labels).select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        "score",
        col("accepted").cast("int").alias("predicted"),
    )
