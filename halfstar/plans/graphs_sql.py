"""DuckDB reference queries for the `graphs` jobs. Fixed-count iterations are unrolled."""

from halfstar.plans.inputs_sql import LIKES, TRAIN, TRAIN_WITH_SHEET

_DISTINCT_EDGES = "links AS (SELECT DISTINCT user_id, item_id FROM train)"


def _unroll_iterations_sql(edge_table: str, item_aggs: str, user_aggs: str) -> str:
    """Build alternating CTEs `items_1`, `users_1`, ..., `users_10`, seeded from `users_0`."""
    return ",".join(f"""
        items_{step} AS MATERIALIZED (
            SELECT item_id, {item_aggs}
            FROM {edge_table} JOIN users_{step - 1} USING (user_id) GROUP BY item_id
        ),
        users_{step} AS MATERIALIZED (
            SELECT user_id, {user_aggs}
            FROM {edge_table} JOIN items_{step} USING (item_id) GROUP BY user_id
        )""" for step in range(1, 11))


_BIAS = "count(*) AS n_ratings, sum(centered - bias) / (count(*) + 5) AS bias"

FIT_USER_ITEM_BIASES = f"""
WITH {TRAIN},
edges AS (SELECT *, rating - avg(rating) OVER () AS centered FROM train),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM train),
{_unroll_iterations_sql("edges", _BIAS, _BIAS)}
SELECT 'user' AS side, user_id AS id, n_ratings, bias FROM users_10
UNION ALL SELECT 'item', * FROM items_10"""

_WEIGHTED_MEAN = """count(*) AS n_ratings, avg(rating) AS mean_rating,
    sum(weight * rating) / sum(weight) AS weighted_mean"""
_REPUTATION = "1 / (0.5 + avg((rating - weighted_mean) ** 2)) AS weight"

REPUTATION_WEIGHTED_MEANS = f"""
WITH {TRAIN}, users_0 AS (SELECT DISTINCT user_id, 1 AS weight FROM train),
{_unroll_iterations_sql("train", _WEIGHTED_MEAN, _REPUTATION)}
FROM items_10"""

_ITEM_SCORE_UPDATE = "sum(weight / n_items) AS score"
_USER_WEIGHT_UPDATE = (
    "0.85 * sum(score / n_fans) + if(user_id = 944, 0.15, 0) AS weight"
)

RANDOM_WALK_RECOMMENDATIONS = f"""
WITH {TRAIN_WITH_SHEET}, {LIKES},
edges AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n_items,
           count(*) OVER (PARTITION BY item_id) AS n_fans
    FROM likes
),
users_0 AS (SELECT 944 AS user_id, 1 AS weight),
{_unroll_iterations_sql("edges", _ITEM_SCORE_UPDATE, _USER_WEIGHT_UPDATE)}
SELECT row_number() OVER (ORDER BY round(score, 12) DESC, item_id)::INT AS rank, item_id, score
FROM items_10 WHERE item_id NOT IN (SELECT item_id FROM train WHERE user_id = 944)
QUALIFY rank <= 5"""

RATING_GRAPH_COMPONENTS = f"""
WITH RECURSIVE {TRAIN}, {_DISTINCT_EDGES},
spokes AS (SELECT DISTINCT item_id, min(item_id) OVER (PARTITION BY user_id) AS hub FROM links),
arcs AS (SELECT item_id, hub AS next_id FROM spokes UNION SELECT hub, item_id FROM spokes),
labels(item_id, component_id) USING KEY (item_id) AS (
    SELECT DISTINCT item_id, item_id FROM links
    UNION ALL
    SELECT next_id, min(labels.component_id)
    FROM labels JOIN arcs USING (item_id) JOIN recurring.labels known ON known.item_id = next_id
    WHERE labels.component_id < known.component_id GROUP BY next_id
),
sizes AS (
    SELECT component_id, count(DISTINCT item_id) AS n_items, count(DISTINCT user_id) AS n_users
    FROM links JOIN labels USING (item_id) GROUP BY component_id
)
FROM labels JOIN sizes USING (component_id)"""

DENSE_RATING_CORE = f"""
WITH RECURSIVE {TRAIN}, {_DISTINCT_EDGES},
peeled(user_id, item_id, is_stable) AS (
    SELECT *, false FROM links
    UNION ALL
    SELECT user_id, item_id, bool_and(stays) OVER () FROM (
        SELECT *, count(*) OVER (PARTITION BY user_id) >= 20
              AND count(*) OVER (PARTITION BY item_id) >= 5 AS stays
        FROM peeled WHERE NOT is_stable
    ) QUALIFY stays
),
core AS (FROM peeled WHERE is_stable)
SELECT 'user' AS side, user_id AS id, count(*) AS n_links FROM core GROUP BY user_id
UNION ALL SELECT 'item', item_id, count(*) FROM core GROUP BY item_id"""
