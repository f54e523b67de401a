import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import col, md5, substring, when

from tabwright.execution import create_small_df
from tabwright.operators.encode import FeatureEncoder, OneHotEncoder, ordinal_encode
from tabwright.operators.prepare import (
    FeatureAssembler,
    MedianImputer,
    ModeImputer,
    Ratios,
    Standardizer,
    Winsorizer,
    promote_numeric,
)
from tabwright.operators.stage import load_model, save_model
from tests.helpers import collect_sorted_rows


def make_value_table(spark, values, dtype="double"):
    return create_small_df(spark, enumerate(values), f"id int, x {dtype}")


def fit_and_transform(estimator, df):
    return [row.x for row in estimator.fit(df).transform(df).orderBy("id").collect()]


def test_median_imputer_averages_two_middle_values(spark):
    assert (
        fit_and_transform(
            MedianImputer(["x"]), make_value_table(spark, [1, 2, 3, 4, None])
        )[-1]
        == 2.5
    )


def test_mode_imputer_breaks_ties_by_first_occurrence(spark):
    df = make_value_table(
        spark, [None, None, None, "b", "a", "b", "a"], "string"
    ).repartition(3)
    assert fit_and_transform(ModeImputer(["x"], "id"), df)[0] == "b"


def test_winsorizer_caps_outliers_and_keeps_nulls(spark):
    df = make_value_table(spark, [1, 2, 3, 4, 100, None])
    assert fit_and_transform(Winsorizer(["x"]), df) == [1, 2, 3, 4, 7, None]


def test_standardizer_supports_population_and_sample_stddev(spark):
    df = make_value_table(spark, [1, 2, 3])
    assert fit_and_transform(Standardizer(["x"]), df) == pytest.approx(
        [-(1.5**0.5), 0, 1.5**0.5]
    )
    assert fit_and_transform(Standardizer(["x"], sample_sd=True), df) == [-1, 0, 1]
    assert (
        fit_and_transform(Standardizer(["x"]), make_value_table(spark, [0.1] * 50))
        == [0] * 50
    )


def test_reloaded_pipeline_applies_fitted_statistics_to_new_rows(spark, tmp_path):
    schema = "`a.b` double, `c d` double"
    train_df = create_small_df(spark, [(1, 2), (3, 0), (None, 4)], schema)
    ratios = Ratios.of_neighbours(train_df.columns)
    stages = [
        MedianImputer(train_df.columns),
        ratios,
        Standardizer(["c d"], sample_sd=True),
    ]
    model = Pipeline(
        stages=[*stages, FeatureAssembler(train_df.columns + ratios.names)]
    ).fit(train_df)
    save_model(model, f"{tmp_path}/model")
    test_df = create_small_df(spark, [(None, 8), (5, 0)], schema)
    reloaded = PipelineModel.load(f"{tmp_path}/model")
    assert collect_sorted_rows(reloaded.transform(test_df), "features") == [
        ([2, 3, 0.25],),
        ([5, -1, 0],),
    ]


def test_unseen_levels_encode_as_zeros_and_input_columns_are_preserved(spark, tmp_path):
    schema = "n double, c string"
    train_df = create_small_df(
        spark, [(1, "b"), (3, "B"), (None, "A"), (2, None)], schema
    )
    save_model(FeatureEncoder(["n"], ["c"]).fit(train_df), f"{tmp_path}/model")
    encoder = load_model(spark, f"{tmp_path}/model")
    assert encoder.names == ["n", "c_B", "c_b"]
    encoded_df = encoder.transform(
        create_small_df(spark, [(None, "new"), (2, "b")], schema)
    )
    assert collect_sorted_rows(encoded_df) == [
        (None, "new", [0, 0, 0]),
        (2, "b", [0, 0, 1]),
    ]


def test_one_hot_encoder_rejects_column_exceeding_max_levels(spark):
    with pytest.raises(ValueError, match="more than 5 levels"):
        OneHotEncoder(["x"], max_levels=5).fit(
            make_value_table(spark, "abcdef", "string")
        )


def test_feature_encoder_handles_high_cardinality_column(spark):
    df = spark.range(5_000).selectExpr("id", "format_string('%04d', id) AS x")
    encoded_df = FeatureEncoder([], ["x"]).fit(df).transform(df)
    nonzero_df = encoded_df.selectExpr(
        "id", "array_position(features, 1)", "size(array_remove(features, 0))"
    )
    assert collect_sorted_rows(nonzero_df) == [
        (level, level, min(level, 1)) for level in range(5_000)
    ]


def test_only_columns_of_unsigned_numbers_are_promoted(spark):
    rows = [("1.5", "1", "7"), ("NA", "-2", "8"), ("1.2.3", "3", "9"), (None, "4", "")]
    promoted_df = promote_numeric(
        create_small_df(spark, rows, "a string, b string, c string"), ["c"]
    )
    assert promoted_df.dtypes == [("a", "double"), ("b", "string"), ("c", "string")]
    assert [row.a for row in promoted_df.collect()] == [1.5, None, None, None]


def test_ordinal_encode_low_and_high_cardinality_paths_match(spark):
    level = when(col("id") % 7 > 0, md5((col("id") % 90).cast("string")))
    df = spark.range(300).withColumns({"a": level, "b": substring(level, 1, 1)})
    joined_df = ordinal_encode(df, ["a", "b"], max_levels=10)
    assert joined_df.dtypes == [("id", "bigint"), ("a", "int"), ("b", "int")]
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        ordinal_encode(df, ["a", "b"])
    )
