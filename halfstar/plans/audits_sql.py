"""DuckDB reference queries for the jobs in `audits`."""

from halfstar.plans.inputs_sql import (
    DEVIATION,
    HAS_IDS,
    MODEL,
    SCORED,
    TEST,
    TEST_PAIRS,
    TRAIN,
)


def _count_check_sql(name: str, observed: str, expected: str) -> str:
    """Build a check query that compares the row counts of two table expressions."""
    return f"""
    SELECT '{name}' AS check_name, *, observed = expected AS passed
    FROM (SELECT count(*) AS observed FROM {observed}),
         (SELECT count(*) AS expected FROM {expected})
    """


def _table_checks_sql(table: str, expected_rows: int) -> str:
    rows_with_ids = f"{table} WHERE {HAS_IDS}"
    checks = [
        _count_check_sql("row_count", table, f"range({expected_rows})"),
        _count_check_sql("ids_present", rows_with_ids, table),
        _count_check_sql(
            "rating_on_scale", f"{table} WHERE rating BETWEEN 1 AND 5", table
        ),
        _count_check_sql(
            "pairs_unique",
            f"(SELECT DISTINCT user_id, item_id FROM {rows_with_ids})",
            rows_with_ids,
        ),
        _count_check_sql("rows_unique", f"(SELECT DISTINCT * FROM {table})", table),
    ]
    return f"SELECT '{table}' AS table_name, * FROM ({' UNION ALL '.join(checks)})"


def _range_check_sql(name: str, predictor: str) -> str:
    scored_rows = f"scored WHERE predictor = '{predictor}'"
    return _count_check_sql(
        name, f"{scored_rows} AND prediction BETWEEN 1 - 1e-9 AND 5 + 1e-9", scored_rows
    )


_UNCLEANED_TRAIN = f"train AS (FROM ratings WHERE {HAS_IDS} AND isfinite(rating))"
_DEVIATION_RANGE = _count_check_sql(
    "deviation_range",
    f"train JOIN users USING (user_id) WHERE abs({DEVIATION}) <= 1 + 1e-9",
    "train",
)
_COVERAGE = _count_check_sql("coverage", "scored WHERE predictor = 'baseline'", "test")

CHECK_RATINGS = f"""
{_table_checks_sql("ratings", 80_000)} UNION ALL {_table_checks_sql("test_ratings", 20_000)}"""

CHECK_MODEL_INVARIANTS = f"""
WITH {_UNCLEANED_TRAIN}, {TEST_PAIRS}, {SCORED}
{_DEVIATION_RANGE}
UNION ALL {_range_check_sql("baseline_range", "baseline")}
UNION ALL {_range_check_sql("popularity_range", "popularity")}
UNION ALL {_COVERAGE}"""

CHECK_ROW_COUNT = (
    f"WITH {TRAIN} {_count_check_sql('row_count', 'train', 'range(80000)')}"
)

CHECK_UNIQUE_PAIRS = f"""
WITH {TRAIN} {_count_check_sql("pairs_unique", "(SELECT DISTINCT user_id, item_id FROM train)", "train")}"""

CHECK_DEVIATION_RANGE = f"WITH {_UNCLEANED_TRAIN}, {MODEL} {_DEVIATION_RANGE}"

CHECK_PREDICTION_RANGE = f"""
WITH {TRAIN}, {TEST_PAIRS}, {SCORED} {_range_check_sql("prediction_range", "popularity")}"""

CHECK_COVERAGE = f"WITH {TRAIN}, {TEST_PAIRS}, {SCORED} {_COVERAGE}"

REPEATED_RATING_PAIRS = f"""
WITH {TRAIN}
SELECT user_id, item_id, count(*) AS n_rows, count(DISTINCT rating) AS n_values,
       first(rating ORDER BY rated_at NULLS FIRST, rating) AS first_rating,
       last(rating ORDER BY rated_at NULLS FIRST, rating) AS last_rating
FROM train GROUP BY ALL HAVING count(*) > 1"""

COLD_START_REPORT = f"""
WITH {TRAIN}, {TEST},
known AS (
    SELECT *, user_id IN (SELECT user_id FROM train) AS has_user,
           item_id IN (SELECT item_id FROM train) AS has_item,
           EXISTS (FROM train WHERE user_id = test.user_id AND item_id = test.item_id) AS has_pair
    FROM test
)
SELECT CASE WHEN has_pair THEN 'seen_pair' WHEN has_user AND has_item THEN 'warm'
            WHEN has_item THEN 'cold_user' WHEN has_user THEN 'cold_item'
            ELSE 'cold_both' END AS category,
       count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       avg(rating) AS mean_rating, count(*) / (SELECT count(*) FROM test) AS share
FROM known GROUP BY category"""

CATALOG_COVERAGE = f"""
WITH {TRAIN}, counts AS (SELECT item_id, count(*) AS n FROM train GROUP BY item_id)
SELECT item_id,
       CASE WHEN movies.item_id IS NULL THEN 'unlisted' WHEN n IS NULL THEN 'unrated'
            WHEN title IS NULL OR regexp_full_match(title, ' *') THEN 'untitled' END AS problem,
       coalesce(n, 0) AS n_ratings
FROM counts FULL JOIN movies USING (item_id) WHERE problem IS NOT NULL"""

DUPLICATE_TITLES = f"""
WITH {TRAIN},
names AS (
    SELECT item_id, trim(regexp_replace(lower(nfc_normalize(title)), ' +', ' ', 'g'), ' ') AS name
    FROM movies WHERE name <> ''
),
shared AS (
    SELECT name, min(item_id) AS group_id, count(DISTINCT item_id) AS n_items,
           count(rating) AS pooled_count, avg(rating) AS pooled_mean
    FROM names LEFT JOIN train USING (item_id) GROUP BY name HAVING n_items > 1
)
SELECT * EXCLUDE (name) FROM names JOIN shared USING (name)"""

SUSPICIOUS_RATERS = f"""
WITH {TRAIN},
gaps AS (
    SELECT user_id, rating, abs(
        rating - (sum(rating) OVER item - sum(rating) OVER pair)
               / nullif(count(*) OVER item - count(*) OVER pair, 0)
    ) AS gap
    FROM train WINDOW item AS (PARTITION BY item_id), pair AS (PARTITION BY item_id, user_id)
)
SELECT user_id, count(*) AS n_compared, avg(gap) AS mean_gap,
       avg((rating IN (1, 5))::INT) AS extreme_share, round(avg(gap), 9) >= 1.5 AS is_suspicious
FROM gaps WHERE gap IS NOT NULL GROUP BY user_id HAVING count(*) >= 10"""

RATING_BURSTS = f"""
WITH {TRAIN},
daily AS (
    SELECT item_id, rated_at::DATE AS rated_on, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM train WHERE rated_at IS NOT NULL GROUP BY ALL HAVING count(*) >= 5
)
SELECT daily.*, count(rating) AS prior_count, avg(rating) AS prior_mean
FROM daily LEFT JOIN train
    ON train.item_id = daily.item_id AND rated_at::DATE BETWEEN rated_on - 28 AND rated_on - 1
GROUP BY ALL HAVING 28 * n_ratings >= 10 * prior_count"""
