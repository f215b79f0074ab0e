"""DuckDB reference queries for the results of the jobs in `feeds` after all input is processed."""

from halfstar.plans.inputs_sql import (
    BASELINE,
    FEED,
    HAS_IDS,
    LINES,
    MODEL,
    TRAIN,
    ranked_recommendations_sql,
)

STREAM_INGEST_RATINGS = f"""
WITH {LINES} SELECT line_id, file_name, user_id, item_id, rating FROM collection"""

STREAM_RATING_STATISTICS = f"""
WITH {FEED},
sides AS (
    SELECT 'user' AS side, user_id AS id, rating FROM feed
    UNION ALL SELECT 'item', item_id, rating FROM feed
    UNION ALL SELECT 'global', 0, rating FROM feed
)
SELECT side, id, count(*) AS n_ratings, avg(rating) AS mean_rating, min(rating) AS min_rating,
       max(rating) AS max_rating
FROM sides GROUP BY side, id"""

STREAM_CURRENT_ITEM_MEANS = f"""
WITH decisions AS (
    FROM rating_events
    WHERE {HAS_IDS} AND (kind = 'withdraw' OR kind = 'rate' AND rating BETWEEN 1 AND 5)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, event_id DESC
    )
)
SELECT item_id, count(*) FILTER (kind = 'rate') AS n_current,
       avg(rating) FILTER (kind = 'rate') AS mean_rating,
       count(*) FILTER (kind = 'withdraw') AS n_withdrawn
FROM decisions GROUP BY item_id"""

STREAM_DAILY_ITEM_RATINGS = f"""
WITH {FEED}
SELECT item_id, rated_at::DATE AS rated_on, count(*) AS n_ratings, avg(rating) AS mean_rating,
       count(*) FILTER (rating >= 4) AS n_likes
FROM feed WHERE received_at <= rated_at + INTERVAL 24 HOURS GROUP BY ALL"""

STREAM_TRENDING_ITEMS = f"""
WITH {FEED},
windows AS (
    SELECT received_at::DATE + ahead::INT AS last_day, item_id, count(DISTINCT user_id) AS n_users,
           avg(rating) AS mean_rating
    FROM feed, range(7) AS days(ahead) GROUP BY ALL
)
SELECT last_day,
       row_number() OVER (PARTITION BY last_day ORDER BY n_users DESC, item_id)::INT AS rank,
       item_id, n_users, mean_rating
FROM windows QUALIFY rank <= 10"""

STREAM_RATING_SESSIONS = f"""
WITH {FEED},
paused AS (
    SELECT *, received_at > INTERVAL 30 MINUTES
        + lag(received_at) OVER (PARTITION BY user_id ORDER BY received_at) AS after_pause
    FROM feed
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY received_at)
        AS sitting
    FROM paused
)
SELECT user_id, min(received_at) AS started_at, max(received_at) AS ended_at,
       count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, sitting"""

STREAM_PREDICTION_ERROR = f"""
WITH {TRAIN}, {FEED}, {MODEL}
SELECT received_at::DATE AS received_on, count(*) AS n_events, count(u) AS n_scored,
       count(u) FILTER (d IS NULL) AS n_cold_item,
       avg(abs(rating - coalesce({BASELINE}, (FROM overall)))) FILTER (u IS NOT NULL) AS mae
FROM feed LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id) GROUP BY received_on"""

STREAM_RECOMMENDATIONS = f"""
WITH {TRAIN}, {FEED}, {MODEL},
rated AS (
    SELECT user_id, item_id, rating FROM train UNION ALL SELECT user_id, item_id, rating FROM feed
),
active AS (
    SELECT user_id, avg(rating) AS u FROM rated SEMI JOIN feed USING (user_id) GROUP BY user_id
),
{ranked_recommendations_sql("popularity", served="active")}
SELECT user_id, rank, item_id, prediction FROM lists"""
