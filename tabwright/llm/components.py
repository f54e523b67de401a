"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    stack,
    when,
)

from tabwright.execution import materialize
from tabwright.llm.corpus import salted_left_join


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with the minimum node ID in its ``component``.

    The minimum node itself is omitted. Each step uses a min with map-side aggregation and a salted
    join, so high-degree nodes and large components do not cause task skew.
    """
    directed = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    edges = materialize(directed.filter(col("node") != col("parent")))
    while not _is_star_forest(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))))
    return edges.withColumnRenamed("parent", "component")


def with_components(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``node``, defaulting to the node's own ID."""
    joined_df = salted_left_join(df, components_df, ["node"])
    return joined_df.withColumn("component", coalesce("component", "node"))


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined_df = salted_left_join(edges, _min_parents(edges), ["node"])
    return joined_df.select(child.alias("node"), col("lowest").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    grandparents_df = _min_parents(edges).withColumnRenamed("node", "parent")
    joined_df = salted_left_join(edges, grandparents_df, ["parent"])
    return joined_df.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    roles_df = edges.select(stack(lit(2), "node", lit(True), "parent", lit(False)))
    role_count = count_if("is_child") + F.max((~col("is_child")).cast("int"))
    counts_df = (
        roles_df.toDF("node", "is_child").groupBy("node").agg(role_count.alias("ties"))
    )
    return counts_df.filter(col("ties") > 1).count() == 0
