"""Correlations and nearest neighbours for a wide numeric table stored as one vector column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, forall

from tabwright.functions.numeric import finite_or_null
from tabwright.operators.correlation import compute_element_correlations
from tabwright.operators.neighbours.points import SearchConfig
from tabwright.operators.neighbours.rows import build_neighbour_graph
from tabwright.sources.tables import read_table

EMBEDDING_DIM = 64
N_NEIGHBOURS = 12
# In 64 dimensions a query scans nearly every block, so use large (32 MiB) blocks.
SEARCH = SearchConfig(tolerance=1e-12, block_points=65_536)


def vector_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between all 64 dimensions, using pairwise-complete rows."""
    return compute_element_correlations(
        read_table(spark, data_dir, "embeddings"), "embedding", EMBEDDING_DIM
    )


def vector_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact 12 nearest neighbours of each complete, finite vector."""
    all_finite = forall("embedding", lambda value: finite_or_null(value).isNotNull())
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .filter((array_size("embedding") == EMBEDDING_DIM) & all_finite)
        .select("vec_id", col("embedding").cast("array<double>"))
    )
    return build_neighbour_graph(vectors, "vec_id", "embedding", N_NEIGHBOURS, SEARCH)
