"""DuckDB reference query for the only job in `estimates` that has an exact result."""

from halfstar.plans.inputs_sql import TRAIN

APPROX_LOOKALIKE_USERS = f"""
WITH {TRAIN},
links AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, item_id FROM train) QUALIFY size >= 10
)
SELECT a.user_id, b.user_id AS other_user_id, count(*) AS n_common,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM links a JOIN links b ON a.item_id = b.item_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))"""
