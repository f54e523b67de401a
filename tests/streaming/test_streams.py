"""Streaming output must match batch output regardless of arrival order, batching and restarts."""

from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tabwright.execution import create_small_df
from tabwright.plans.churn.subscribers import churn_clean, clean_records
from tabwright.sources.tables import read_table
from tabwright.streaming.upsert import MIN_FILES_TO_COMPACT, UpsertTable
from tests.helpers import collect_sorted_rows


def deliver_in_two_runs(table_file: str, input_dir: Path, start_query) -> None:
    """Stream the second half of a table, then restart the query and stream the first half."""
    table = pq.read_table(table_file)
    input_dir.mkdir()
    for name, half in (
        ("a", table[len(table) // 2 :]),
        ("b", table[: len(table) // 2]),
    ):
        pq.write_table(half, input_dir / f"{name}.parquet")
        start_query(str(input_dir)).awaitTermination()


@pytest.fixture
def table(spark, tmp_path):
    """Return an upsert table seeded with keys 0 to 9 at version 1."""
    upsert_table = UpsertTable(
        str(tmp_path), ["key"], version=["version"], bucket_by=["key"], buckets=2
    )
    upsert_table.create(spark, make_version_table(spark, []).schema)
    upsert_table.merge(make_version_table(spark, [(key, 1) for key in range(10)]))
    return upsert_table


def make_version_table(spark, rows):
    return create_small_df(spark, rows, "key int, version int")


def test_merge_is_idempotent_and_ignores_stale_versions(spark, table):
    for _ in range(2):
        table.merge(make_version_table(spark, [(0, 2), (1, 0), (2, None)]))
    assert collect_sorted_rows(table.read(spark)) == [
        (0, 2),
        *((key, 1) for key in range(1, 10)),
    ]


def get_file_mtimes(table):
    return {
        path: path.stat().st_mtime_ns for path in Path(table.path).glob("*/*/*.parquet")
    }


def test_small_merge_does_not_rewrite_existing_files(spark, table):
    table.merge(spark.range(200_000).selectExpr("int(id) AS key", "1 AS version"))
    before = get_file_mtimes(table)
    table.merge(make_version_table(spark, [(key, 2) for key in range(50)]))
    after = get_file_mtimes(table)
    assert before.items() <= after.items()
    assert (
        sum(pq.read_metadata(path).num_rows for path in after.keys() - before.keys())
        == 50
    )
    assert collect_sorted_rows(table.read(spark).groupBy("version").count()) == [
        (1, 199_950),
        (2, 50),
    ]


@pytest.mark.parametrize("failing_write", [1, 2], ids=["snapshot", "changes"])
def test_crash_during_compaction_causes_no_data_loss(
    spark, table, monkeypatch, failing_write
):
    original_write = DataFrameWriter.parquet
    failed_paths = []

    def try_merge_with_injected_failure(batch_df):
        write_counter = iter(range(3))

        def write_or_fail(writer, path):
            before = get_file_mtimes(table)
            original_write(writer, path)
            if next(write_counter) == failing_write:
                for file in get_file_mtimes(table).keys() - before.keys():
                    file.unlink()
                failed_paths.append(path)
                raise OSError(
                    "the old files are gone and the new ones are not in place"
                )

        with monkeypatch.context() as patch, suppress(OSError):
            patch.setattr(DataFrameWriter, "parquet", write_or_fail)
            table.merge(batch_df)
            return True
        return False

    last_version = 2 * MIN_FILES_TO_COMPACT + 2
    for version in range(2, last_version + 1):
        batch_df = make_version_table(
            spark, [(key, version) for key in (0, 1, 2, 3, 4, 100 + version)]
        )
        if not try_merge_with_injected_failure(batch_df):
            table.merge(batch_df)
    assert len(failed_paths) >= 2 and len(get_file_mtimes(table)) <= 2 * (
        MIN_FILES_TO_COMPACT + 3
    )
    assert collect_sorted_rows(table.read(spark)) == [
        *((key, last_version if key < 5 else 1) for key in range(10)),
        *((100 + version, version) for version in range(2, last_version + 1)),
    ]
