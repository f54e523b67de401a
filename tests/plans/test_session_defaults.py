import pytest

from tabwright.plans.churn.subscribers import clean_records
from tabwright.session import HUGE_METHOD_LIMIT_SETTING


@pytest.mark.parametrize(("chosen", "expected"), [(None, "8000"), ("20000", "20000")])
def test_clean_records_sets_huge_method_limit_only_if_unset(spark, chosen, expected):
    session = spark.newSession()
    session.conf.unset(HUGE_METHOD_LIMIT_SETTING)
    if chosen:
        session.conf.set(HUGE_METHOD_LIMIT_SETTING, chosen)
    assert clean_records(session.sql("SELECT ' 3 ' AS tenure")).first().tenure == 3
    assert session.conf.get(HUGE_METHOD_LIMIT_SETTING) == expected
