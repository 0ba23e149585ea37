"""DuckDB reference queries for the clustering jobs that do not use random initialization."""


def _nearest_centroid_sql(points: str, centroids: str) -> str:
    """Build a query that adds each point's nearest centroid ID and the squared distance to it."""
    return f"""
    SELECT * EXCLUDE (all_centroids, best), best.cluster_id, best.squared_distance
    FROM (
        SELECT *, list_min([
            {{'squared_distance':
                  list_sum([(p[1] - p[2]) ** 2 FOR p IN list_zip(features, c.features)]),
              'cluster_id': c.cluster_id}}
            FOR c IN all_centroids]) AS best
        FROM (SELECT *, (SELECT list(c) FROM {centroids} c) AS all_centroids FROM {points})
        WHERE all_centroids IS NOT NULL
    )
    """


_MEAN_VECTOR_EXPR = (
    "[avg(features[1]), avg(features[2]), avg(features[3]), avg(features[4])]"
)

_VECTORS_CTE = f"""
vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS features FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
centroids AS (
    SELECT label AS cluster_id, arg_min(features, vec_id) AS features
    FROM vectors WHERE label IS NOT NULL GROUP BY label
),
assigned AS ({_nearest_centroid_sql("vectors", "centroids")})
"""

_HITS_CTE = f"""
hits AS (
    SELECT hit_class, [exit_velocity, elevation_angle, apex, true_distance] AS features
    FROM home_runs WHERE len(list_filter(features, lambda x: isfinite(x) AND x <> 0)) = 4
),
labelled AS (FROM hits WHERE hit_class IN (0, 1, 2)),
step_0 AS MATERIALIZED (
    SELECT hit_class AS cluster_id, {_MEAN_VECTOR_EXPR} AS features FROM labelled GROUP BY hit_class
)
"""

STANDARDIZE_FEATURES = f"""
WITH {_VECTORS_CTE}
SELECT vec_id, feature_no,
       CASE WHEN min(x) OVER feature = max(x) OVER feature THEN 0
            ELSE (x - avg(x) OVER feature) / stddev_pop(x) OVER feature END AS scaled_value
FROM (
    SELECT vec_id, unnest(features) AS x, generate_subscripts(features, 1)::INT - 1 AS feature_no
    FROM vectors
)
WINDOW feature AS (PARTITION BY feature_no)
"""

ASSIGN_NEAREST_CENTROID = f"""
WITH {_VECTORS_CTE}
SELECT vec_id, cluster_id, squared_distance FROM assigned
"""

SCORE_CENTROIDS = f"""
WITH {_VECTORS_CTE}
SELECT cluster_id, count(vec_id) AS point_count, coalesce(sum(squared_distance), 0) AS cost,
       -(SELECT sum(squared_distance) FROM assigned) AS score
FROM centroids LEFT JOIN assigned USING (cluster_id) GROUP BY cluster_id
"""

ALIGN_CLUSTER_LABELS = f"""
WITH RECURSIVE {_VECTORS_CTE},
cells AS (
    SELECT cluster_id, label, count(vec_id) AS n
    FROM (SELECT cluster_id, unnest((SELECT list(cluster_id) FROM centroids)) AS label
          FROM centroids)
    LEFT JOIN assigned USING (cluster_id, label) GROUP BY cluster_id, label
),
steps (free) AS (
    SELECT list(cells ORDER BY n DESC, cluster_id, label) FROM cells
    UNION ALL
    SELECT [c FOR c IN free IF c.cluster_id <> free[1].cluster_id AND c.label <> free[1].label]
    FROM steps WHERE len(free) > 1
)
SELECT free[1].cluster_id AS cluster_id, free[1].label AS matched_label, free[1].n AS overlap_count,
       (SELECT count(label) FROM assigned a WHERE a.cluster_id = free[1].cluster_id)
           AS labelled_count
FROM steps WHERE len(free) > 0
"""

CONFUSION_REPORT = f"""
WITH {_HITS_CTE},
outcomes AS (
    SELECT hit_class AS actual, cluster_id AS predicted, (hit_class = cluster_id)::INT AS is_right
    FROM ({_nearest_centroid_sql("labelled", "step_0")})
)
SELECT actual, predicted, count(is_right) AS point_count,
       (SELECT avg(is_right) FROM outcomes o WHERE o.actual = cell.actual) AS recall,
       (SELECT avg(is_right) FROM outcomes) AS accuracy,
       (SELECT count(*) FROM outcomes WHERE is_right = 0) AS error_count
FROM (
    SELECT cluster_id AS actual, unnest((SELECT list(cluster_id) FROM step_0)) AS predicted
    FROM step_0
) cell LEFT JOIN outcomes USING (actual, predicted)
GROUP BY actual, predicted
"""

_KMEANS_ITERATIONS_CTE = ",".join(f"""
    step_{step + 1} AS MATERIALIZED (
        SELECT cluster_id, coalesce(moved.features, step_{step}.features) AS features
        FROM step_{step} LEFT JOIN (
            SELECT cluster_id, {_MEAN_VECTOR_EXPR} AS features FROM ({_nearest_centroid_sql("hits", f"step_{step}")})
            GROUP BY cluster_id
        ) moved USING (cluster_id)
    )""" for step in range(10))

KMEANS_FROM_GIVEN_START = f"""
WITH {_HITS_CTE}, {_KMEANS_ITERATIONS_CTE}
SELECT cluster_id, count(squared_distance) AS point_count,
       coalesce(sum(squared_distance), 0) AS cost,
       c.features[1] AS c_velocity, c.features[2] AS c_angle, c.features[3] AS c_apex,
       c.features[4] AS c_distance
FROM step_10 c LEFT JOIN ({_nearest_centroid_sql("hits", "step_10")}) USING (cluster_id)
GROUP BY ALL
"""
