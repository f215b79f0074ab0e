"""DuckDB reference queries for the `loading` jobs."""

from halfstar.plans.inputs_sql import HAS_IDS, IS_VALID, LINES, SHEET

READ_RATINGS = f"WITH {LINES} SELECT user_id, item_id, rating FROM collection"

INGEST_RATINGS = f"""
WITH {LINES}
SELECT line_id, raw.file_name,
       CASE WHEN raw.n_fields < 3 THEN 'too_few_fields'
            WHEN raw.user_id IS NULL OR raw.item_id IS NULL THEN 'bad_id'
            WHEN raw.rating IS NULL THEN 'bad_rating'
            WHEN raw.rating NOT BETWEEN 1 AND 5 THEN 'off_scale'
            ELSE 'ok' END AS status,
       good.user_id, good.item_id, good.rating
FROM line_values raw LEFT JOIN collection good USING (line_id)"""

READ_PERSONAL_RATINGS = f"WITH {SHEET} SELECT user_id, item_id, rating FROM personal"

PERSONAL_RATING_PROFILE = f"""
WITH {SHEET}
SELECT (SELECT count(*) FROM sheet_lines) AS n_lines, count(*) AS n_ratings,
       count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating, min(rating) AS min_rating,
       max(rating) AS max_rating, n_items >= 20 AS has_enough
FROM personal"""

READ_ITEM_CATALOG = f"WITH {SHEET} FROM sheet_titles"

APPEND_PERSONAL_RATINGS = f"""
WITH {LINES}, {SHEET}
SELECT 'collection' AS origin, line_id, user_id, item_id, rating FROM collection
UNION ALL SELECT 'sheet', line_id, user_id, item_id, rating FROM personal"""

APPEND_RATINGS = f"""
SELECT user_id, item_id, rating FROM ratings WHERE {IS_VALID}
UNION ALL SELECT user_id, item_id, rating FROM newcomer_ratings WHERE {IS_VALID}"""

MERGE_RATING_EVENTS = f"""
WITH candidates AS (
    SELECT user_id, item_id, rating, rated_at, NULL AS event_id, 'rate' AS kind
    FROM ratings WHERE {IS_VALID}
    UNION ALL SELECT user_id, item_id, rating, rated_at, event_id, kind FROM rating_events
    WHERE {HAS_IDS} AND (kind = 'withdraw' OR kind = 'rate' AND rating BETWEEN 1 AND 5)
)
SELECT user_id, item_id, rating, rated_at FROM candidates
QUALIFY kind = 'rate' AND 1 = row_number() OVER (
    PARTITION BY user_id, item_id
    ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC
)"""
