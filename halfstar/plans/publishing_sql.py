"""DuckDB reference queries for the jobs in `publishing`."""

from halfstar.plans.inputs_sql import (
    IS_VALID,
    MODEL,
    RATED,
    TRAIN,
    ranked_recommendations_sql,
)
from halfstar.plans.loading_sql import MERGE_RATING_EVENTS

_LATEST_RATINGS = f"""
SELECT * FROM ratings WHERE {IS_VALID}
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC
)"""


def _recommendations_sql(ratings_sql: str) -> str:
    return f"""(
    WITH train AS ({ratings_sql}), {MODEL}, {RATED}, {ranked_recommendations_sql("baseline")}
    SELECT user_id, item_id, rank FROM lists
)"""


def _greedy_selection_step_sql(rank: int) -> str:
    previous_cte = f"picks_{rank - 1}"
    return f"""
picks_{rank} AS MATERIALIZED (
    FROM {previous_cte} UNION ALL (
        SELECT {rank}, item_id, count(*), count(*) FILTER (
            user_id NOT IN (SELECT user_id FROM links SEMI JOIN {previous_cte} USING (item_id))
        ) AS gain
        FROM links ANTI JOIN {previous_cte} USING (item_id)
        GROUP BY item_id ORDER BY gain DESC, item_id LIMIT 1
    )
)"""


SPLIT_RATING_FILES = f"""
SELECT user_id, item_id, if(place > n - n // 5, 'test', 'train') AS file_name, rating
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n,
           row_number() OVER (PARTITION BY user_id ORDER BY rated_at NULLS FIRST, item_id) AS place
    FROM ({_LATEST_RATINGS})
)"""

MAKE_STARTER_SHEET = f"""
WITH {TRAIN},
links AS MATERIALIZED (
    SELECT DISTINCT user_id, item_id FROM train SEMI JOIN movies USING (item_id)
),
picks_0(rank, item_id, n_users, n_new_users) AS (SELECT 0, 0, 0, 0 LIMIT 0),
{",".join(map(_greedy_selection_step_sql, range(1, 21)))}
SELECT rank, item_id, title, n_users, n_new_users,
       sum(n_new_users) OVER (ORDER BY rank) / (SELECT count(DISTINCT user_id) FROM train)
           AS reached_share
FROM picks_20 JOIN movies USING (item_id)"""

PUBLISH_RECOMMENDATION_CHANGES = f"""
WITH old_lists AS {_recommendations_sql(_LATEST_RATINGS)}, new_lists AS {_recommendations_sql(MERGE_RATING_EVENTS)}
SELECT user_id, item_id,
       CASE WHEN a.rank IS NULL THEN 'added' WHEN b.rank IS NULL THEN 'dropped' ELSE 'moved' END
           AS change,
       a.rank AS old_rank, b.rank AS new_rank
FROM old_lists a FULL JOIN new_lists b USING (user_id, item_id)
WHERE a.rank IS DISTINCT FROM b.rank"""
