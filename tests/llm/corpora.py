"""Small test corpora. All texts are synthetic."""

import hashlib
import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CLASHING_COLUMNS = "key n score shard spans kept node length count label".split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "nul\x00inside and no break and wide　space \x1c too",
    "ÄRGER é é ΣΑΣ İ 梦想 🙂🙂 ▁ ▁▁x <|endoftext|> it's",
    "x" * 70_000,
)


def corpus(
    spark: SparkSession, rows: Iterable[Document], num_partitions: int = 3
) -> DataFrame:
    """Create a partitioned documents DataFrame with extra columns to expose name collisions."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    docs_df = spark.createDataFrame(pa.table(columns)).repartition(num_partitions)
    return docs_df.withColumns({name: lit("clash") for name in CLASHING_COLUMNS})


def assign_doc_ids(texts: Iterable[str | None], start_id: int = 0) -> list[Document]:
    return list(enumerate(texts, start_id))


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 5_000
) -> list[str]:
    """Generate random words of one to four syllables."""
    syllables = ("ta", "ren", "mo", "li", "ost", "ku", "pe", "dra", "in", "sul")
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(n_words))
    return ["".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids]


def generate_overlapping_texts(
    rng: random.Random, n_docs: int, vocab_size: int
) -> list[str]:
    """Generate texts that mix random words with spans copied from the same or an earlier text."""
    docs: list[list[str]] = []
    for _ in range(n_docs):
        words: list[str] = []
        for _ in range(rng.randrange(1, 7)):
            source = rng.choice([*docs[:3], *docs[-20:], words])
            start = rng.randrange(len(source) + 1)
            words += source[start : start + rng.choice([9, 12, 19, 20, 21, 45])]
            words += generate_words(rng, rng.randrange(25), vocab_size)
        docs.append(words)
    return [
        "".join(word + rng.choice([" "] * 30 + ["\n", " \t"]) for word in doc)
        for doc in docs
    ]


def read_sample_rows(data_dir: str, table: str, columns: Sequence[str]) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    values = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*values.values(), strict=True))


def read_sample_documents(data_dir: str) -> list[Document]:
    return read_sample_rows(data_dir, "documents", ["doc_id", "text"])


def sha256(value: bytes | str) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()
