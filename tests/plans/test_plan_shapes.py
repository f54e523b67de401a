"""Tests for physical plan properties that determine how queries scale."""

import re

import pytest

from tabwright.plans import creatures, deliveries, scores, vectors
from tabwright.plans.churn import features


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(query) -> str:
        query(spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        features.churn_feature_matrix,
        features.churn_holdout_split,
        creatures.matchup_winners,
        deliveries.churn_csv_load,
        scores.score_fallback,
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(plan_of, query):
    assert not re.search(r"\bExchange|Python|Arrow", plan_of(query))


def test_neighbour_search_uses_only_equi_joins(plan_of):
    assert not re.search(
        "Cartesian|NestedLoop", plan_of(vectors.vector_nearest_neighbours)
    )
