"""Vector correlation and nearest-neighbour queries in DuckDB SQL."""

VECTOR_CORRELATIONS = """
WITH elements AS (
    SELECT vec_id, dim::INT AS dim,
           CASE WHEN isfinite(embedding[dim]) THEN embedding[dim]::DOUBLE END AS value
    FROM (SELECT *, unnest(range(1, 65)) AS dim FROM embeddings))
SELECT a.dim AS dim_a, b.dim AS dim_b, count(a.value + b.value) AS n_pairs,
       CASE WHEN isfinite(corr(a.value, b.value)) THEN corr(a.value, b.value) END AS correlation
FROM elements a JOIN elements b USING (vec_id) WHERE a.dim < b.dim GROUP BY a.dim, b.dim"""

VECTOR_NEAREST_NEIGHBOURS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64),
pairs AS (
    SELECT a.vec_id, b.vec_id AS neighbour_id, list_distance(a.vector, b.vector) AS distance
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id)
SELECT vec_id,
       (row_number() OVER (PARTITION BY vec_id ORDER BY round(distance, 12), neighbour_id))::INT
           AS neighbour_rank, neighbour_id, distance
FROM pairs QUALIFY neighbour_rank <= 12"""
