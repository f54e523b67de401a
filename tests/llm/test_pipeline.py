"""Test that each corpus pipeline stage removes exactly the bad data injected for it."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import corpus, assign_doc_ids, generate_words

BENCHMARK_TEXT = "which of these ten plain words does the benchmark ask about"


def write_tables(spark, data_dir, docs, labels):
    extra_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    corpus(spark, docs).withColumns(extra_columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_TEXT]}),
        data_dir / "benchmark.parquet",
    )


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(10)
    texts = [" ".join(generate_words(rng, rng.randrange(100, 900))) for _ in range(80)]
    texts[:20] = [text.upper().replace(" ", "!! ") for text in texts[:20]]
    texts[70], texts[71] = texts[30], texts[31] + " and a little more"
    texts[72] += f" {BENCHMARK_TEXT}"
    # Fake credential for testing.
    texts[73] += " password=plainlymadeupvalue"
    texts[74] = texts[75] = None
    docs = [*assign_doc_ids(texts), (40, texts[40])]
    labelled_ids = [*range(10), *range(20, 60), 74]
    write_tables(
        spark, tmp_path, docs, [(doc_id, int(doc_id >= 20)) for doc_id in labelled_ids]
    )

    pieces_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    remaining_ids = sorted(doc_id for doc_id, _ in docs)
    removed_by_stage = {
        "quality": range(20),
        "near_dedup": [40, 70, 71],
        "decontamination": [72],
    }
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        for doc_id in removed_by_stage.get(stage_name, []):
            remaining_ids.remove(doc_id)
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage_name}")
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
        )
        assert collect_sorted_rows(stage_df, "doc_id") == [
            (doc_id,) for doc_id in remaining_ids
        ]

    texts[73] = texts[73].replace("plainlymadeupvalue", "[SECRET]")
    expected = [
        (doc_id, texts[doc_id], texts[doc_id] and len(texts[doc_id]))
        for doc_id in remaining_ids
    ]
    assert collect_sorted_rows(stage_df, "doc_id", "text", "n_chars") == expected
    token_check_df = pieces_df.groupBy("doc_id").agg(
        F.sum("length") == F.max("doc_tokens")
    )
    assert collect_sorted_rows(token_check_df) == [
        (doc_id, True) for doc_id in remaining_ids
    ]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
