"""DuckDB reference queries for the `prediction` jobs."""

from halfstar.plans.inputs_sql import (
    FEED,
    IS_VALID,
    ITEM_COSINES,
    MODEL,
    PAIR_DEVIATIONS,
    SCORED,
    TEST_PAIRS,
    TRAIN,
    denormalize_sql,
    room,
)

_DISTINCT_TEST_PAIRS = (
    f"{TEST_PAIRS}, asked AS (SELECT DISTINCT user_id, item_id FROM test)"
)


def _predictions_sql(predictor: str) -> str:
    return f"""
    WITH {TRAIN}, {TEST_PAIRS}, {SCORED}
    SELECT user_id, item_id, prediction FROM scored WHERE predictor = '{predictor}'"""


RATINGS_WITH_USER_MEAN = f"""
WITH {TRAIN}
SELECT user_id, item_id, rating, avg(rating) OVER (PARTITION BY user_id) AS user_mean FROM train"""

NORMALIZED_DEVIATIONS = f"""
WITH {TRAIN}, {MODEL}
SELECT user_id, item_id, rating, u AS user_mean,
       if(abs(rating - u) <= 1e-9, 1, {room("rating")}) AS scale, (rating - u) / scale AS deviation
FROM train JOIN users USING (user_id)"""

RATING_SCALE = f"SELECT user_id, item_id, rating, scale FROM ({NORMALIZED_DEVIATIONS})"

ITEM_DEVIATIONS = (
    f"WITH {TRAIN}, {MODEL} SELECT item_id, d AS item_deviation FROM items"
)

STORE_BASELINE_MODEL = f"""
WITH {TRAIN}, {MODEL}
SELECT 'item' AS side, item_id AS id, n AS n_ratings, m AS mean_rating, d AS deviation FROM items
UNION ALL SELECT 'user', user_id, user_count, u, NULL FROM users
UNION ALL SELECT 'global', 0, count(*), avg(rating), NULL FROM train"""

REFRESH_BASELINE_MODEL = f"""
WITH earlier AS ({ITEM_DEVIATIONS}), {FEED},
train AS (
    SELECT user_id, item_id, rating FROM ratings WHERE {IS_VALID}
    UNION ALL SELECT user_id, item_id, rating FROM feed
),
{MODEL}
SELECT item_id, n AS n_ratings,
       (SELECT count(*) FROM feed WHERE feed.item_id = items.item_id) AS n_added,
       d AS deviation, item_deviation AS old_deviation
FROM items LEFT JOIN earlier USING (item_id)"""

PREDICT_GLOBAL = _predictions_sql("global")
PREDICT_USER_MEAN = _predictions_sql("user")
PREDICT_ITEM_MEAN = _predictions_sql("item")
PREDICT_BASELINE = _predictions_sql("baseline")
PREDICT_POPULARITY = _predictions_sql("popularity")

PREDICT_BY_MEANS = f"""
WITH {TRAIN}, {TEST_PAIRS}, {SCORED}
SELECT user_id, item_id, g AS global_prediction, coalesce(u, g) AS user_prediction,
       coalesce(m, g) AS item_prediction
FROM features"""

PREDICT_ITEM_NEIGHBORS = f"""
WITH {TRAIN}, {_DISTINCT_TEST_PAIRS}, {MODEL}, {ITEM_COSINES},
own AS MATERIALIZED (
    SELECT asked.*, links.item_id AS neighbor_id, x FROM asked JOIN links USING (user_id)
),
evidence AS (FROM own JOIN cosines USING (item_id, neighbor_id) WHERE similarity > 1e-9),
expected AS (
    SELECT user_id, item_id, count(similarity) AS n_neighbors,
           (any_value(mean_x) + coalesce(sum(similarity * x), 0))
               / (1 + coalesce(sum(similarity), 0)) AS e
    FROM asked JOIN vectors USING (item_id) LEFT JOIN evidence USING (user_id, item_id) GROUP BY ALL
)
SELECT user_id, item_id, n_neighbors, {denormalize_sql("e")} AS prediction
FROM expected JOIN users USING (user_id)"""

PREDICT_USER_NEIGHBORS = f"""
WITH {TRAIN}, {_DISTINCT_TEST_PAIRS}, {MODEL}, {PAIR_DEVIATIONS},
units AS (
    SELECT *, sqrt(sum(x * x) OVER (PARTITION BY user_id)) AS length
    FROM links QUALIFY length > 1e-9
),
bridges AS (
    SELECT a.item_id AS via, sign(a.x) AS side, b.item_id AS goal,
           sum(a.x / a.length) AS weight, sum(a.x / a.length * b.x) AS pull
    FROM units a JOIN units b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL
),
own AS MATERIALIZED (
    SELECT user_id, asked.item_id AS goal, units.item_id AS via, sign(x) AS side, x / length AS unit
    FROM asked JOIN units USING (user_id)
),
evidence AS (
    SELECT user_id, goal AS item_id, sum(unit * weight) AS weight, sum(unit * pull) AS pull
    FROM own LEFT JOIN bridges USING (via, side, goal) GROUP BY ALL
),
expected AS (
    SELECT user_id, item_id, coalesce(weight, 0) AS support,
           (d + coalesce(pull, 0)) / (1 + support) AS e
    FROM asked LEFT JOIN items USING (item_id) LEFT JOIN evidence USING (user_id, item_id)
)
SELECT user_id, item_id, support, coalesce({denormalize_sql("e")}, (FROM overall)) AS prediction
FROM expected JOIN users USING (user_id)"""

PREDICT_SLOPE_ONE = f"""
WITH {TRAIN}, {_DISTINCT_TEST_PAIRS}, {MODEL},
links AS (SELECT user_id, item_id, avg(rating) AS r FROM train GROUP BY ALL),
differences AS (
    SELECT a.item_id AS via, b.item_id AS goal, count(*) AS n, sum(b.r - a.r) AS difference
    FROM links a JOIN links b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL
),
terms AS (
    SELECT asked.*, sum(n)::BIGINT AS n, sum(n * r + difference) / sum(n) AS mean
    FROM asked JOIN links USING (user_id)
    JOIN differences ON via = links.item_id AND goal = asked.item_id
    GROUP BY ALL
)
SELECT user_id, item_id, coalesce(n, 0) AS n_terms, coalesce(mean, u, (FROM overall)) AS prediction
FROM asked LEFT JOIN terms USING (user_id, item_id) LEFT JOIN users USING (user_id)"""
