import pytest

from tabwright.operators import encode
from tabwright.operators.encode import OneHotEncoderModel


@pytest.mark.parametrize("modes", [{}, {"kind": "c"}])
@pytest.mark.parametrize("standardized", [False, True])
def test_low_cardinality_encoding_slices_single_lookup_table(
    spark, monkeypatch, modes, standardized
):
    df = spark.range(6).selectExpr("array('a', 'b', 'c', 'd', 'new', null)[id] AS kind")
    encoder = OneHotEncoderModel(
        [("kind", level) for level in "bcd"], modes, [1, 4, 2], 9, standardized
    )
    encoded_df = encoder.transform(df)
    assert (
        encoded_df._jdf.queryExecution().optimizedPlan().toString().count("slice(") == 1
    )
    monkeypatch.setattr(encode, "TABULATED_LEVELS", 0)
    assert encoded_df.collect() == encoder.transform(df).collect()
