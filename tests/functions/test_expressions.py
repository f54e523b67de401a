import sys

import pytest
from pyspark.sql.functions import col, lit

from tabwright.execution import create_small_df
from tabwright.functions import arrays, categories, numeric, text
from tabwright.functions.columns import column, require_columns, to_snake_case


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to a list of values."""

    def apply(function, values, dtype):
        df = create_small_df(spark, [[value] for value in values], f"value {dtype}")
        return [row[0] for row in df.select(function(col("value"))).collect()]

    return apply


def test_white_space_matches_unicode_definition():
    spaces = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }
    assert set(text.WHITE_SPACE) == spaces - set("\x1c\x1d\x1e\x1f")


def test_clean_text_trims_before_matching_missing_tokens(evaluate):
    values = ["a b", "\ta\xa0", "é ", " NA ", "NA", "na", "N/A", "", " ", "~~", None]
    expected = ["a b", "a", "é", None, None, "na", None, None, None, "~~", None]
    assert evaluate(text.clean_text, values, "string") == expected


def test_to_number_parses_only_finite_decimals(evaluate):
    valid = {
        value: float(value) for value in ("1.5", " -2 ", ".5", "5.", "+1E2", "1" * 20)
    }
    invalid = [
        "?",
        "NaN",
        "inf",
        "12d",
        "1,200.50",
        "0x10",
        "1e999",
        ".",
        "1e",
        "٣",
        "",
        None,
    ]
    assert evaluate(text.to_number, list(valid), "string") == list(valid.values())
    assert evaluate(text.to_number, invalid, "string") == [None] * len(invalid)


def test_percent_label_rounds_half_up(evaluate):
    labels = evaluate(
        lambda n: text.percent_label(n, lit(2000)), [0, 1, 23, 494, 2000], "long"
    )
    assert labels == ["0.0%", "0.1%", "1.2%", "24.7%", "100.0%"]


def test_formatting_handles_nulls(evaluate):
    labels = evaluate(lambda v: text.format_label("<%s>", v), ["5%", None], "string")
    assert labels == ["<5%>", "<nan>"]
    assert evaluate(text.format_metric, [0.5, None], "double") == ["0.500", None]
    assert evaluate(text.join_names, [["a", None, "b"], []], "array<string>") == [
        "a, , b",
        "",
    ]


def test_finite_or_null_replaces_nan_and_infinity_with_null(evaluate):
    values = [1.0, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate(numeric.finite_or_null, values, "double") == [
        1.0,
        None,
        None,
        None,
        None,
    ]


def test_bucketize_is_right_inclusive_and_puts_nulls_in_last_bucket(evaluate):
    buckets = evaluate(
        lambda v: numeric.bucketize(v, [12, 48], "sml"), [12, 13, 48, 49, None], "int"
    )
    assert buckets == list("smmll")


def test_arithmetic_helpers_handle_nulls_and_edge_cases(evaluate):
    assert evaluate(lambda v: numeric.safe_ratio(lit(6), v), [3, 0, None], "int") == [
        2,
        0,
        0,
    ]
    assert evaluate(lambda v: numeric.clip(v, 1, 3), [0, 2, 9, None], "int") == [
        1,
        2,
        3,
        None,
    ]
    assert evaluate(lambda v: numeric.net_amount(v, lit(5)), [7, 2, None], "int") == [
        2,
        0,
        None,
    ]
    assert evaluate(lambda v: numeric.ceil_divide(v, 2), [2**60 + 1], "long") == [
        2**59 + 1
    ]


def test_scale_by_category_multiplies_as_doubles(evaluate):
    def scale(value):
        return numeric.scale_by_category(value, lit("a"), {"a": 1.4})

    assert evaluate(scale, [45, -45, None], "int") == [62, -62, None]


def test_threshold_excludes_boundary_unless_inclusive(evaluate):
    assert evaluate(numeric.threshold, [0.5, 0.6, None], "double") == [0, 1, None]
    assert evaluate(
        lambda v: numeric.threshold(v, inclusive=True), [0.5], "double"
    ) == [1]


def test_recode_nullifies_or_preserves_unmapped_values(evaluate):
    codes, mapping = [2, 4, 3, None], {2: 0, 4: 1}
    assert evaluate(lambda v: categories.recode(v, mapping), codes, "int") == [
        0,
        1,
        None,
        None,
    ]
    assert evaluate(lambda v: categories.recode(v, mapping, True), codes, "int") == [
        0,
        1,
        3,
        None,
    ]
    assert evaluate(lambda v: categories.as_factor(v, [4], ["x"]), [2, 4], "int") == [
        None,
        "x",
    ]


def test_double_array_preserves_precision(evaluate):
    values = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, float("inf")]
    assert evaluate(lambda _: arrays.double_array(values), [0], "int") == [values]
    assert evaluate(lambda _: arrays.double_array([]), [0], "int") == [[]]


def test_column_names_support_dots_and_backticks(spark):
    df = spark.range(1).toDF("a.`b` c")
    assert df.select(column("a.`b` c")).first()[0] == 0
    with pytest.raises(ValueError, match="label"):
        require_columns(df, ["label"])


@pytest.mark.parametrize(
    ("header", "name"),
    [
        ("MonthlyCharges", "monthly_charges"),
        ("customerID", "customer_id"),
        ("Type 1", "type_1"),
        ("pH", "ph"),
    ],
)
def test_snake_case(header, name):
    assert to_snake_case(header) == name
