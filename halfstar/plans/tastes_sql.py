"""DuckDB reference queries for the jobs in `tastes`."""

from halfstar.plans.inputs_sql import (
    DEVIATION,
    MODEL,
    TEST_PAIRS,
    TRAIN,
    denormalize_sql,
)

_GENRE_PREFERENCES = f"""{TRAIN}, {MODEL},
memberships AS (
    SELECT DISTINCT * FROM (SELECT item_id, unnest(genres) AS genre FROM movie_genres)
    WHERE genre IS NOT NULL
),
labelled AS (
    SELECT *, {DEVIATION} AS deviation
    FROM train JOIN users USING (user_id) JOIN items USING (item_id)
    JOIN memberships USING (item_id)
),
tastes AS (
    SELECT user_id, genre, count(*) AS n_ratings, sum(deviation - d) / (count(*) + 2) AS taste
    FROM labelled GROUP BY user_id, genre
)"""

GENRE_RATING_PROFILES = f"""
WITH {_GENRE_PREFERENCES}
SELECT genre, count(DISTINCT item_id) AS n_items, count(*) AS n_ratings,
       avg(rating) AS mean_rating, avg(deviation) AS mean_deviation
FROM labelled GROUP BY genre"""

USER_GENRE_TASTES = f"WITH {_GENRE_PREFERENCES} FROM tastes"

PREDICT_GENRE_TASTE = f"""
WITH {_GENRE_PREFERENCES}, {TEST_PAIRS},
expected AS (
    SELECT user_id, item_id, u, avg(coalesce(d, 0) + coalesce(taste, 0)) AS x
    FROM (SELECT DISTINCT user_id, item_id FROM test) JOIN users USING (user_id)
    LEFT JOIN items USING (item_id) LEFT JOIN memberships USING (item_id)
    LEFT JOIN tastes USING (user_id, genre)
    GROUP BY user_id, item_id, u
)
SELECT user_id, item_id, least(5, greatest(1, {denormalize_sql("x")})) AS prediction FROM expected"""
