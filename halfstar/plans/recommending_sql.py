"""DuckDB reference queries for the jobs in `recommending`."""

from halfstar.plans.inputs_sql import (
    IS_VALID,
    ITEM_COSINES,
    LIKES,
    MODEL,
    OWNER,
    RATED,
    TRAIN,
    TRAIN_WITH_SHEET,
    ranked_recommendations_sql,
)
from halfstar.plans.loading_sql import APPEND_RATINGS
from halfstar.plans.prediction_sql import PREDICT_BASELINE

_SHEET_USER_CTES = f"{TRAIN_WITH_SHEET}, {MODEL}, {RATED}"

_LIKE_COOCCURRENCE = f"""{LIKES},
fans AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS n FROM likes),
together AS (
    SELECT one.item_id, other.item_id AS other_id, one.n AS a, other.n AS b, count(*) AS c
    FROM fans one JOIN fans other ON one.user_id = other.user_id AND one.item_id <> other.item_id
    GROUP BY ALL
)"""

USER_RATED_ITEMS = f"""
SELECT DISTINCT user_id, item_id FROM ({APPEND_RATINGS})
WHERE user_id IN (SELECT user_id FROM newcomer_ratings)"""

UNRATED_CANDIDATES = f"""
WITH {TRAIN_WITH_SHEET}
SELECT 944::BIGINT AS user_id, item_id FROM train EXCEPT SELECT user_id, item_id FROM train"""

RANK_UNRATED_ITEMS = f"""
WITH {_SHEET_USER_CTES}, {ranked_recommendations_sql("baseline", served=OWNER, n=None)}
SELECT item_id, rank::BIGINT AS rank, prediction FROM lists"""

TOP_PREDICTIONS = f"""
SELECT user_id,
       row_number() OVER (ORDER BY round(prediction, 9) DESC, item_id, user_id)::INT AS rank,
       item_id, prediction
FROM (SELECT DISTINCT * FROM ({PREDICT_BASELINE})) QUALIFY rank <= 100"""

RECOMMEND_BASELINE = f"""
WITH {_SHEET_USER_CTES}, {ranked_recommendations_sql("baseline", served=OWNER)}
SELECT user_id, rank, item_id, prediction FROM lists"""

RECOMMEND_POPULARITY = f"""
WITH {_SHEET_USER_CTES}, {ranked_recommendations_sql("popularity", served=OWNER)}
SELECT user_id, rank, item_id, prediction FROM lists"""

TITLED_RECOMMENDATIONS = f"""
WITH {_SHEET_USER_CTES}, {ranked_recommendations_sql("baseline", served=OWNER)}
SELECT user_id, rank, item_id, title, prediction
FROM lists LEFT JOIN sheet_titles USING (item_id)"""

RECOMMEND_ALL_USERS = f"""
WITH {TRAIN}, {MODEL}, {RATED}, {ranked_recommendations_sql("baseline")}
SELECT user_id, rank, item_id, prediction FROM lists"""

RECOMMEND_ALL_USERS_POPULARITY = f"""
WITH {TRAIN}, {MODEL}, {RATED}, {ranked_recommendations_sql("popularity")}
SELECT user_id, rank, item_id, title, prediction FROM lists LEFT JOIN movies USING (item_id)"""

RECOMMEND_NEWCOMERS = f"""
WITH train AS ({APPEND_RATINGS}), {MODEL}, {RATED},
newcomers AS (FROM users WHERE user_id IN (SELECT user_id FROM newcomer_ratings WHERE {IS_VALID})),
{ranked_recommendations_sql("baseline", "popularity", served="newcomers")}
SELECT user_id, predictor, rank, item_id, title, prediction
FROM lists LEFT JOIN movies USING (item_id)"""

ITEM_NEIGHBORS = f"""
WITH {TRAIN}, {MODEL}, {ITEM_COSINES}
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, neighbor_id)::INT
           AS rank,
       neighbor_id, n_common, similarity
FROM cosines WHERE round(similarity, 9) > 0 QUALIFY rank <= 20"""

ALSO_LIKED_RULES = f"""
WITH {TRAIN}, {_LIKE_COOCCURRENCE}, everyone AS (SELECT count(DISTINCT user_id) AS n FROM likes)
SELECT item_id, other_id AS also_item_id, c AS n_both, c / a AS confidence, c * n / (a * b) AS lift
FROM together, everyone WHERE c >= 5 AND 10 * c >= a AND c * n > a * b"""

RECOMMEND_FROM_LIKED_ITEMS = f"""
WITH {TRAIN}, {_LIKE_COOCCURRENCE},
neighbors AS (
    SELECT item_id, other_id, c / sqrt(a * b) AS similarity FROM together WHERE c >= 3
    QUALIFY 20 >= row_number() OVER (
        PARTITION BY item_id ORDER BY round(similarity, 9) DESC, other_id
    )
),
candidates AS (
    SELECT user_id, other_id, sum(similarity) AS score,
           first(item_id ORDER BY round(similarity, 9) DESC, item_id) AS because_item_id
    FROM likes JOIN neighbors USING (item_id) GROUP BY user_id, other_id
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, other_id)::INT
           AS rank,
       other_id AS item_id, score, because_item_id
FROM candidates ANTI JOIN train ON train.user_id = candidates.user_id AND train.item_id = other_id
QUALIFY rank <= 5"""
