"""Test queries on small synthetic tables against hand-computed results."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabwright.plans import creatures, deliveries
from tabwright.plans.cells.deliveries import cell_delivery_preparation_job
from tabwright.plans.cells.samples import (
    Prepared,
    clean_samples_with_texts,
    read_samples,
)
from tabwright.plans.churn import features
from tests.helpers import read_report, collect_sorted_rows


def write(folder, table, /, **columns):
    pq.write_table(pa.table(columns), folder / f"{table}.parquet")
    return str(folder)


def write_export_lines(tmp_path, folder, **files):
    lines = [(name, line) for name, text in files.items() for line in text.split("\n")]
    names, texts = zip(*lines, strict=True)
    metadata = {
        "line_id": range(len(lines)),
        "folder": [folder] * len(lines),
        "file_name": names,
    }
    return write(tmp_path, "export_lines", **metadata, line_text=texts)


def test_matchup_damage_and_winners(spark, tmp_path):
    raw_stats = dict(
        hp=[50, 80, 9], attack=[41, 45, 5], defense=[20, 21, 99], speed=[5, 5, 1]
    )
    stats = {name: pa.array(values, pa.int32()) for name, values in raw_stats.items()}
    attributes = {"name": ["a", "b", "c"], "type_1": ["Fire", "Moss", "Rock"]}
    write(tmp_path, "creatures", creature_id=[1, 2, 3], **attributes, **stats)
    pairings = {"left_id": [1, 2, 1], "right_id": [2, 1, 3]}
    data_dir = write(tmp_path, "matchups", matchup_id=[1, 2, 3], **pairings)
    # Fire boosts attack from 41 to 61. Both a and b need two hits; left attacks first and wins.
    columns = ("matchup_id", "left_damage", "right_damage", "winner_name", "hits")
    assert collect_sorted_rows(
        creatures.matchup_winners(spark, data_dir), *columns
    ) == [
        (1, 40, 25, "a", 2),
        (2, 25, 40, "b", 2),
        (3, 0, 0, None, None),
    ]


def test_near_zero_variance_drops_features_with_frequency_ratio_above_19(
    spark, tmp_path
):
    columns = {
        "tenure": [0] * 38 + [1] * 2,
        "support_calls": [0] * 39 + [1],
        "data_gb": [2.5] * 40,
    }
    data_dir = write(
        tmp_path, "subscribers", row_id=range(40), churn=["No"] * 40, **columns
    )
    actual = collect_sorted_rows(
        features.churn_near_zero_variance(spark, data_dir), "feature", "dropped"
    )
    assert actual == [("data_gb", True), ("support_calls", True), ("tenure", False)]


def test_csv_schema_inference_and_numeric_promotion(spark, tmp_path):
    data_dir = write_export_lines(
        tmp_path, "wine", f="a,b,c,d\n1,-1,true,1.2.3\nNA,2.5,FALSE,4"
    )
    inferred = collect_sorted_rows(
        deliveries.csv_schema_inference(spark, data_dir), "position", "inferred_type"
    )
    assert [dtype for _, dtype in inferred] == ["bigint", "double", "boolean", "string"]
    promoted = collect_sorted_rows(
        deliveries.csv_numeric_promotion(spark, data_dir), "column_name", "total"
    )
    assert promoted == [("a", 1), ("b", None), ("c", None), ("d", 4)]


def test_creature_csv_load_casts_fields_and_nulls_invalid_values(spark, tmp_path):
    text = "hp,name,legendary,hp,attack,x\n4.0, a ,TRUE ,9,1e1,\n"
    text += '2.5,"NaN",1,9,3e9,\n -5, ,fAlse,9,1d,\n1'
    loaded_df = deliveries.creature_csv_load(
        spark, write_export_lines(tmp_path, "creatures", f=text)
    )
    assert collect_sorted_rows(loaded_df) == [
        (1, "f", " a ", None, 4, 10, None, None, True),
        (2, "f", None, None, None, None, None, None, None),
        (3, "f", " ", None, -5, None, None, None, False),
    ]


def test_cell_delivery_files_are_preprocessed_independently(spark, tmp_path):
    data_dir = write_export_lines(
        tmp_path,
        "cells",
        a="sample_code_number,size,dots,site,flat,class_code\n"
        "7,1,1.2.3,b,3.3,2\n7,NaN,10,,3.3,4\n7,3,30,NA,,9",
        b="class_code,site,size\n4,z,5",
        c="size\n1",
    )
    prepared_df = cell_delivery_preparation_job(spark, data_dir, f"{tmp_path}/out")
    values_by_column = {}
    for row in prepared_df.orderBy("line_id").collect():
        key = row.file_name, row.position, row.column_name, row.kind
        values_by_column.setdefault(key, []).append(row.value)
    assert values_by_column == {
        ("a", 2, "size", "numeric"): [-1, 0, 1],
        ("a", 3, "dots", "promoted"): [0, -1, 1],
        ("a", 4, "site", "category"): [2, 1, None],
        ("a", 5, "flat", "numeric"): [0, 0, 0],
        ("b", 2, "site", "category"): [1],
        ("b", 3, "size", "numeric"): [0],
    }
    assert dict(collect_sorted_rows(prepared_df, "line_id", "malignant")) == {
        1: 0,
        2: 1,
        3: None,
        5: 1,
    }
    assert [
        row["file_name"] for row in read_report(tmp_path / "out", "refused_files")
    ] == ["c"]
    assert len(read_report(tmp_path / "out", "prepared")) == 14


def test_extra_string_columns_become_screening_features(spark, tmp_path):
    string_columns = {"depth": ["1", "NA", "3"], "site": ["b", None, "a"]}
    numeric_columns = {
        "row_id": [1, 2, 3],
        "mitoses": [3, 2, 1],
        "class_code": [2, 4, 4],
    }
    write(tmp_path, "cell_samples", **numeric_columns, **string_columns)
    raw_df = read_samples(spark, f"{tmp_path}/cell_samples.parquet")
    prepared = Prepared.with_z_scores(clean_samples_with_texts(raw_df))
    assert prepared.names == ["mitoses", "depth", "site", "ratio_mitoses_to_depth"]
    actual = [
        values for _, values in collect_sorted_rows(prepared.rows, "row_id", "features")
    ]
    assert actual == [
        pytest.approx(row) for row in ([1, -1, 2, -1], [0, 0, 0, 0], [-1, 1, 1, -1])
    ]
