"""K-nearest-neighbour search over the rows of a DataFrame.

Rows are deduplicated by vector before any distance is computed, so a large group of duplicates
costs no more than a single row. Keys must be unique integers, and vectors must be finite and of
equal length.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from tabwright.execution import materialize, run_concurrently
from tabwright.functions.columns import alias_columns
from tabwright.operators.joins import disable_broadcast, salted_join
from tabwright.operators.neighbours.points import (
    EXACT_SEARCH,
    SearchConfig,
    find_nearest_points,
)
from tabwright.operators.ordering import limit_per_group

NEIGHBOURS_COL = "neighbours"


def deduplicate_points(
    df: DataFrame, key: str, vector: str, first: int | None = None, **aggregates: Column
) -> DataFrame:
    """Checkpoint one row per ``vector`` with its lowest key (``point``) and row count (``weight``).

    If ``first`` is set, aggregate only that many rows per vector, taking the lowest keys.
    """
    agg_exprs = {"point": F.min(key), "weight": count("*"), **aggregates}
    if first is None:
        points = df.groupBy(col(vector).alias("vector")).agg(*alias_columns(agg_exprs))
    else:
        # A second window reuses the shuffle of the first. A groupBy on doubles would shuffle again.
        vector_window = Window.partitionBy(vector).orderBy(key)
        full_window = vector_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        numbered_df = limit_per_group(df, [vector], key, first).select(
            col(vector).alias("vector"),
            *alias_columns(
                {name: expr.over(full_window) for name, expr in agg_exprs.items()}
            ),
            row_number().over(vector_window).alias("_copy"),
        )
        points = numbered_df.filter(col("_copy") == 1).drop("_copy")
    return materialize(points.withColumn("point", col("point").cast("long")))


def join_point_results(
    df: DataFrame, vector: str, points: DataFrame, results: DataFrame
) -> DataFrame:
    """Join ``results``, which has one row per ``point``, back to ``df`` on the vector column."""
    vectors_df = points.select("point", col("vector").alias(vector))
    return salted_join(
        df, vectors_df.join(disable_broadcast(results), "point").drop("point"), [vector]
    )


def _group_duplicate_vectors(
    df: DataFrame, key: str, vector: str, k: int, extra_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by vector, collecting the ``k`` rows with the lowest keys as ``members``.

    Ties are broken by key, so the remaining duplicates can never be among the ``k`` nearest.
    """
    members = collect_list(struct(col(key).alias("key"), *extra_cols))
    return deduplicate_points(
        df.select(key, vector, *extra_cols), key, vector, first=k, members=members
    )


def _find_nearest_members(
    queries: DataFrame, corpus: DataFrame, k: int, search: SearchConfig
) -> DataFrame:
    """Return the ``k`` nearest member rows of each query ``point`` as a sorted array."""
    members_df = find_nearest_points(queries, corpus, k, search).select(
        "point", "nearer", "distance", explode("neighbour.members").alias("member")
    )
    rank = row_number().over(
        Window.partitionBy("point").orderBy("nearer", "member.key")
    )
    sorted_neighbours = sort_array(
        collect_list(struct("place", "distance", "member.*"))
    )
    return (
        members_df.withColumn("place", rank)
        .filter(col("place") <= k)
        .groupBy("point")
        .agg(sorted_neighbours.alias(NEIGHBOURS_COL))
    )


def with_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    key: str,
    vector: str,
    k: int,
    extra_cols: Sequence[str] = (),
    search: SearchConfig = EXACT_SEARCH,
    summary: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``neighbours``, the ``k`` nearest corpus rows of each query, breaking ties by lowest key.

    The column is an array of structs with ``distance``, ``key`` and ``extra_cols``, sorted nearest
    first, or null if the corpus is empty. If ``summary`` is given, its named expressions over that
    array are added instead, so only their results are shuffled back to the query rows.
    """
    query_points, corpus_points = run_concurrently(
        queries.sparkSession,
        lambda: deduplicate_points(queries, key, vector),
        lambda: _group_duplicate_vectors(corpus, key, vector, k, extra_cols),
    )
    nearest_df = _find_nearest_members(query_points, corpus_points, k, search)
    if summary:
        queries, nearest_df = queries.drop(*summary), nearest_df.select(
            "point", *alias_columns(summary)
        )
    return join_point_results(queries, vector, query_points, nearest_df)


def with_self_join_neighbours(
    df: DataFrame,
    key: str,
    vector: str,
    k: int,
    extra_cols: Sequence[str] = (),
    search: SearchConfig = EXACT_SEARCH,
) -> DataFrame:
    """Add ``neighbours`` as in ``with_neighbours``, using ``df`` as both queries and corpus.

    A row is excluded from its own neighbours, but other rows with the same vector are not.
    """
    points = _group_duplicate_vectors(df, key, vector, k + 1, extra_cols)
    neighbours_df = join_point_results(
        df, vector, points, _find_nearest_members(points, points, k + 1, search)
    )
    without_self = F.filter(
        NEIGHBOURS_COL, lambda neighbour: neighbour["key"] != col(key)
    )
    return neighbours_df.withColumn(NEIGHBOURS_COL, F.slice(without_self, 1, k))


def build_neighbour_graph(
    df: DataFrame, key: str, vector: str, k: int, search: SearchConfig = EXACT_SEARCH
) -> DataFrame:
    """Return the k-NN edge list: the key, ``neighbour_rank``, ``neighbour_id`` and ``distance``."""
    neighbours_df = with_self_join_neighbours(
        df.select(key, vector), key, vector, k, search=search
    )
    return neighbours_df.select(
        key, posexplode(NEIGHBOURS_COL).alias("index", "neighbour")
    ).select(
        key,
        (col("index") + 1).alias("neighbour_rank"),
        col("neighbour.key").alias("neighbour_id"),
        "neighbour.distance",
    )
