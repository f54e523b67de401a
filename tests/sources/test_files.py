"""Test CSV I/O and run output directories with synthetic data."""

import pytest
from pyspark.errors import AnalysisException

from tabwright.execution import create_small_df
from tabwright.plans.cells.samples import clean_samples, read_samples
from tabwright.plans.churn.subscribers import (
    get_categorical_columns,
    load_subscribers,
    get_numeric_columns,
)
from tabwright.sources.csv import read_csv_with_schema, read_csv, write_csv
from tabwright.sources.deliveries import Deliveries, read_lines
from tabwright.sources.runs import JobRun, RunFolder
from tests.helpers import read_report, collect_sorted_rows


def write(path, text):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def test_types_are_inferred_after_parsing_null_tokens(spark, tmp_path):
    path = write(
        tmp_path / "a.csv", "i,d.x,b,s,e\r\n1,NaN,TRUE,12d,\r\nN/A,2.5, ,7,NA\r\n"
    )
    df = read_csv(spark, path)
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert collect_sorted_rows(df) == [
        (None, 2.5, None, "7", None),
        (1, None, True, "12d", None),
    ]


def test_explicit_types_override_inference_with_multiline_fields(spark, tmp_path):
    path = write(tmp_path / "a.csv", 'n,s\n7.0,NA\n?,"two\n""lines"""\n')
    df = read_csv(
        spark, path, {"n": "int", "s": "string"}, position="at", multi_line=True
    )
    assert collect_sorted_rows(df) == [(1, 7, "NA"), (2, None, 'two\n"lines"')]


def test_every_line_after_an_unclosed_quote_is_loaded_or_quarantined(spark, tmp_path):
    malformed = {10: '10,"never closed', 500: "500", 999: "999,a,b"}
    lines = ['"n","s"', *(malformed.get(n, f'{n},"a,b"') for n in range(1_000))]
    path = write(tmp_path / "a.csv", "\n".join(lines))
    session, quarantined_dfs = spark.newSession(), []
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    valid_df = read_csv(session, path, quarantine=quarantined_dfs.append)
    assert collect_sorted_rows(valid_df) == [
        (n, "a,b") for n in range(1_000) if n not in malformed
    ]
    assert collect_sorted_rows(quarantined_dfs[0], "line_text") == [
        (line,) for line in malformed.values()
    ]
    assert valid_df.selectExpr("spark_partition_id()").distinct().count() > 3
    with pytest.raises(ValueError, match="malformed quoting"):
        read_csv(spark, path)


def test_headers_that_collide_after_normalization_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="data_gb"):
        load_subscribers(
            spark, write(tmp_path / "a.csv", "Data GB,data_gb,churn\n1,2,No\n")
        )


def test_non_integer_class_codes_become_null(spark, tmp_path):
    path = write(tmp_path / "a.csv", "mitoses,class\n1,2.7\n1,4.9\n1,4.0\n")
    codes = collect_sorted_rows(read_samples(spark, path), "row_id", "class_code")
    assert codes == [(1, None), (2, None), (3, 4)]


def test_row_numbers_preserve_file_order_across_partitions(spark, tmp_path):
    write(tmp_path / "1.csv", "n\n" + "".join(f"{n}\n" for n in range(1, 200)))
    write(tmp_path / "2.csv", "n\n" + "".join(f"{n}\n" for n in range(200, 3_000)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    numbered_df = read_csv(session, str(tmp_path), position="at")
    assert collect_sorted_rows(numbered_df) == [(n, n) for n in range(1, 3_000)]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    quoting_cases = ['"', '""', "a,b", "\\", "a\nb", "a\r\nb", "\r", "#", "a\0b"]
    texts = ["", None, " pad ", *quoting_cases, "é" * 9_000]
    rows = [(text, 0.1 * index) for index, text in enumerate(texts)]
    df = create_small_df(spark, rows, "text string, number double")
    path = f"{tmp_path}/out"
    write_csv(df, path)
    assert collect_sorted_rows(
        read_csv_with_schema(spark, path, df.schema)
    ) == collect_sorted_rows(df)
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(df, path)


def test_load_subscribers_accepts_camel_case_headers_and_extra_columns(spark, tmp_path):
    header = (
        "customerID,gender,tenure,StreamingTV,Lines,MonthlyCharges,TotalCharges,Churn\n"
    )
    path = write(tmp_path / "a.csv", f"{header}01,F,0,No,2,9.5, ,Yes\n")
    subscribers_df = load_subscribers(spark, path)
    assert collect_sorted_rows(subscribers_df) == [
        (1, "01", "F", 0, "No", 2, 9.5, None, 1)
    ]
    assert get_numeric_columns(subscribers_df) == [
        "tenure",
        "lines",
        "monthly_charges",
        "total_charges",
    ]
    assert get_categorical_columns(subscribers_df) == ["gender", "streaming_tv"]


def test_read_samples_accepts_class_as_label_column(spark, tmp_path):
    path = write(
        tmp_path / "a.csv", "Sample_code_number,Bare_nuclei,Class\n5,NaN,2\n5,10,4\n"
    )
    assert collect_sorted_rows(clean_samples(read_samples(spark, path))) == [
        (1, 0, None),
        (2, 1, 10),
    ]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write(tmp_path / "in box" / "a+1 %.csv", "x,y\r\n1,2\r\n")
    write(tmp_path / "in box" / "b.csv", 'y\n"3"\n4,5\n')
    deliveries = Deliveries(read_lines(spark, str(tmp_path)))
    expected = [(2, "a+1 %.csv", "1", "2"), (4, "b.csv", None, "3")]
    assert collect_sorted_rows(deliveries.records(["x", "y"])) == expected
    assert collect_sorted_rows(deliveries.rejected_lines(), "folder", "line_text") == [
        ("in box", "4,5")
    ]


def test_rerun_overwrites_only_its_own_outputs(spark, tmp_path):
    run = RunFolder(spark, str(tmp_path))
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    for num_rows in (5, 2):
        run.write_report("ids", spark.range(num_rows))
        run.write_table("ids", spark.range(num_rows))
    assert len(read_report(tmp_path, "ids")) == run.table("ids").count() == 2
    assert notes_path.read_text() == "keep"


def test_manifest_is_empty_until_run_finishes(spark, tmp_path):
    def read_manifest():
        return [
            item
            for (item,) in collect_sorted_rows(read_csv(spark, f"{tmp_path}/manifest"))
        ]

    for name in ("first", "second"):
        run = JobRun(spark, str(tmp_path))
        run.write_report(name, spark.range(1))
        assert read_manifest() == []
        run.finish()
        assert read_manifest() == [f"reports/{name}", "tables/quarantine"]
