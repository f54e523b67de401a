import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count

from tabwright.execution import create_small_df
from tabwright.functions.columns import columns_by_name
from tabwright.operators.quantiles import (
    QUARTILES,
    compute_exact_quantiles,
    group_quantile,
    rank_distinct_values,
)
from tests.helpers import assert_same_table

PROBABILITIES = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]


def test_quartiles_interpolate_between_finite_values(spark):
    values = (4.0, 1.0, None, 3.0, np.nan, 2.0, np.inf)
    df = create_small_df(spark, [(v, None) for v in values], "a double, b double")
    assert compute_exact_quantiles(df, columns_by_name("ab"), QUARTILES) == {
        "a": [1.75, 2.5, 3.25],
        "b": None,
    }


def test_quantiles_are_exact_across_distributions(spark):
    rng, n = np.random.default_rng(1), 30_001
    columns = {
        "normal": rng.normal(size=n),
        "wide": rng.normal(size=n) * 10.0 ** rng.integers(-300, 300, n),
        "crowded": 1e9 + rng.integers(0, 5_000, n) * np.spacing(1e9),
        "nested": 1 + 10.0 ** rng.uniform(-15, -3, n),
        "mostly_zero": np.where(rng.random(n) < 0.6, 0.0, rng.exponential(size=n)),
    }
    df = spark.createDataFrame(pa.table(columns))
    for name, actual in compute_exact_quantiles(
        df, columns_by_name(columns), PROBABILITIES
    ).items():
        assert actual == np.quantile(columns[name], PROBABILITIES).tolist(), name


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(-1e150, 1e150), min_size=1, max_size=30))
def test_quantiles_match_numpy(spark, values):
    df = create_small_df(spark, [[value] for value in values], "x double")
    actual = compute_exact_quantiles(df, columns_by_name("x"), PROBABILITIES)["x"]
    tolerance = 1e-14 * max(map(abs, values))
    assert actual == pytest.approx(np.quantile(values, PROBABILITIES), abs=tolerance)


def test_group_quantiles_handle_skew_and_nulls(spark):
    rng = np.random.default_rng(2)
    groups = np.where(rng.random(2_000) < 0.4, 0, rng.integers(1, 600, 2_000))
    values = pa.array(rng.normal(size=2_000).round(1), mask=rng.random(2_000) < 0.2)
    table = pa.table({"group": groups, "x": values})
    ranked_df = rank_distinct_values(spark.createDataFrame(table), ["group"], "x")
    actual = (
        ranked_df.groupBy("group")
        .agg(group_quantile(3, 4).alias("q"))
        .orderBy("group")
        .toPandas()
    )
    expected = table.to_pandas().groupby("group")["x"].quantile(0.75)
    np.testing.assert_allclose(actual["q"], expected, atol=1e-12)


def test_small_group_ranking_matches_bucketed_ranking(spark):
    values = (None, 2.0, -0.0, 0.0, 2.0, None, -1.5)
    rows = [(group, x) for group in ("a", "", None) for x in values] + [
        ("b", None),
        ("c", 1.0),
    ]
    df = create_small_df(spark, rows, "group string, x double")
    unbucketed, bucketed = (
        rank_distinct_values(
            df, ["group"], "x", small_groups, rows=count("*")
        ).toArrow()
        for small_groups in (True, False)
    )
    assert_same_table(unbucketed, bucketed, tolerance=0)
