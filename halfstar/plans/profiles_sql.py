"""DuckDB reference queries for the `profiles` jobs."""

from halfstar.plans.inputs_sql import (
    IS_VALID,
    MODEL,
    MEAN_SPREAD,
    TEST_PAIRS,
    TRAIN,
    TRAIN_WITH_SHEET,
)

RATING_PAIRS = f"WITH {TEST_PAIRS} SELECT user_id, item_id FROM test"

GLOBAL_MEAN = f"WITH {TRAIN} SELECT avg(rating) AS global_mean FROM train"

USER_MEANS = f"""
WITH {TRAIN}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM train GROUP BY user_id"""

ITEM_MEANS = f"""
WITH {TRAIN}
SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM train GROUP BY item_id"""

MEAN_SUMMARY = f"WITH {TRAIN}, {MEAN_SPREAD} SELECT side, min_mean, max_mean, mean_of_means FROM spread"

CLOSE_RATIO = f"WITH {TRAIN}, {MEAN_SPREAD} SELECT side, close_ratio FROM spread"

ALL_CLOSE = f"WITH {TRAIN}, {MEAN_SPREAD} SELECT side, all_close FROM spread"

MEAN_RATING_DISTRIBUTION = f"""
WITH {TRAIN}, {MEAN_SPREAD},
bands AS (
    SELECT side, floor(round(gap, 9) * 4) / 4 + 0.0 AS band, count(*) AS n_keys,
           sum(n)::BIGINT AS n_ratings
    FROM offsets GROUP BY ALL
),
shares AS (SELECT *, n_keys / sum(n_keys) OVER (PARTITION BY side) AS share FROM bands)
SELECT *, sum(share) OVER (PARTITION BY side ORDER BY band) AS cumulative_share FROM shares"""

RATING_PROFILE = f"""
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating, min(rating) AS min_rating,
       max(rating) AS max_rating
FROM newcomer_ratings WHERE {IS_VALID} GROUP BY user_id"""

USER_RATING_PROFILES = f"""
WITH {TRAIN}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items,
       avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating,
       abs(avg(rating) - (SELECT avg(rating) FROM train)) < 0.5 AS is_close
FROM train GROUP BY user_id"""

ITEM_RATING_PROFILES = f"""
WITH {TRAIN}
SELECT item_id, title, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating, stddev_pop(rating) AS stddev_rating,
       abs(avg(rating) - (SELECT avg(rating) FROM train)) < 0.5 AS is_close
FROM train LEFT JOIN movies USING (item_id) GROUP BY item_id, title"""

DISTINCT_ITEMS = f"WITH {TRAIN} SELECT DISTINCT item_id FROM train"

ITEM_POPULARITY = (
    f"WITH {TRAIN} SELECT item_id, count(*) AS n_ratings FROM train GROUP BY item_id"
)

POPULARITY_BOUNDS = f"""
SELECT min(n_ratings) AS min_count, max(n_ratings) AS max_count FROM ({ITEM_POPULARITY})"""

ITEM_POPULARITY_PENALTY = f"""
WITH {TRAIN}, {MODEL}
SELECT item_id, n AS n_ratings, min_count, max_count, z AS popularity, penalty FROM items"""

POPULARITY_PENALTY = f"""
WITH {TRAIN_WITH_SHEET}, {MODEL} SELECT item_id, n AS n_ratings, penalty FROM items"""

POPULARITY_LONG_TAIL = f"""
SELECT item_id, n_ratings, row_number() OVER so_far AS rank,
       sum(n_ratings) OVER so_far / sum(n_ratings) OVER () AS cumulative_share,
       5 * (sum(n_ratings) OVER so_far - n_ratings) < 4 * sum(n_ratings) OVER () AS is_head
FROM ({ITEM_POPULARITY})
WINDOW so_far AS (ORDER BY n_ratings DESC, item_id)"""

TOP_MOVIES_BY_DECADE = rf"""
WITH {TRAIN},
scores AS (
    SELECT try_cast(regexp_extract(title, '\(([0-9]{{4}})\) *$', 1) AS INT) // 10 * 10 AS decade,
           item_id, title, count(*) AS n_ratings,
           (sum(rating) + 20 * (SELECT avg(rating) FROM train)) / (count(*) + 20) AS score
    FROM train JOIN movies USING (item_id) GROUP BY item_id, title
)
SELECT decade,
       row_number() OVER (PARTITION BY decade ORDER BY round(score, 9) DESC, item_id)::INT AS rank,
       item_id, title, n_ratings, score
FROM scores WHERE decade IS NOT NULL QUALIFY rank <= 10"""

ITEM_MONTHLY_TREND = f"""
WITH {TRAIN},
monthly AS (
    SELECT item_id, date_trunc('month', rated_at)::DATE AS month_start, count(*) AS n,
           sum(rating) AS total
    FROM train WHERE rated_at IS NOT NULL GROUP BY ALL
)
SELECT item_id, a.month_start, a.n AS n_ratings, a.total / a.n AS mean_rating,
       sum(b.n)::BIGINT AS running_count, sum(b.total) / sum(b.n) AS running_mean,
       max(b.total / b.n) FILTER (date_diff('month', b.month_start, a.month_start) = 1)
           AS previous_mean
FROM monthly a JOIN monthly b USING (item_id) WHERE b.month_start <= a.month_start GROUP BY ALL"""

USER_COHORT_RATINGS = f"""
WITH {TRAIN},
placed AS (
    SELECT *, date_trunc('month', min(rated_at) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM train WHERE rated_at IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT user_id) AS size FROM placed GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, rated_at::DATE)::INT AS months_since,
       count(DISTINCT user_id) AS n_users, count(*) AS n_ratings, avg(rating) AS mean_rating,
       count(DISTINCT user_id) / any_value(size) AS active_share
FROM placed JOIN cohorts USING (cohort_month) GROUP BY ALL"""
