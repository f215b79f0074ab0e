"""DuckDB reference queries for the `measuring` jobs."""

from halfstar.plans.inputs_sql import (
    BASELINE,
    DEVIATION,
    ERRORS,
    IS_VALID,
    MODEL,
    RATED,
    SCORED,
    TEST,
    TEST_PAIRS,
    TRAIN,
    ranked_recommendations_sql,
)

PREDICTION_ERRORS = f"""
WITH {TRAIN}, {TEST}, {SCORED}
SELECT user_id, item_id, rating, prediction, error AS abs_error, pair_rows
FROM scored WHERE predictor = 'baseline'"""

MAE_BY_PREDICTOR = f"WITH {TRAIN}, {TEST}, {ERRORS} FROM errors"

MAE_GLOBAL = (
    f"SELECT n_scored, mae FROM ({MAE_BY_PREDICTOR}) WHERE predictor = 'global'"
)

CUSTOM_PREDICTOR_MAE = f"""
WITH {TRAIN}, {TEST}, {SCORED}
SELECT 'additive' AS predictor, coalesce(sum(pair_rows), 0)::BIGINT AS n_scored,
       sum(pair_rows * abs(rating - least(5, greatest(1, coalesce(u, g) + coalesce(m, g) - g))))
           / sum(pair_rows) AS mae
FROM scored WHERE scored.predictor = 'global'"""

PREDICTION_CHECKSUMS = f"""
WITH {TRAIN}, {TEST_PAIRS}, {SCORED}
SELECT predictor, count(prediction) AS n_scored, sum(prediction) AS prediction_sum
FROM predictors LEFT JOIN scored USING (predictor) GROUP BY predictor"""

PREDICTION_SUM = f"""
SELECT n_scored, prediction_sum FROM ({PREDICTION_CHECKSUMS}) WHERE predictor = 'baseline'"""


def _fold_errors_sql(fold: int) -> str:
    in_fold = f"((user_id::HUGEINT + item_id) % 5 + 5) % 5 = {fold}"
    return f"""(
    WITH train AS (FROM ratings WHERE {IS_VALID} AND NOT {in_fold}),
    test AS (FROM ratings WHERE {IS_VALID} AND {in_fold}), {ERRORS}
    SELECT {fold} AS fold, * FROM errors WHERE n_scored > 0)"""


CROSS_VALIDATE_PREDICTORS = " UNION ALL ".join(map(_fold_errors_sql, range(5)))

QUARTERLY_BACKTEST = f"""
WITH {TRAIN},
test AS (
    SELECT *, date_trunc('quarter', rated_at)::DATE AS quarter_start
    FROM train WHERE rated_at IS NOT NULL
),
fitted AS (FROM (SELECT DISTINCT quarter_start FROM test) JOIN train ON rated_at < quarter_start),
overall AS (SELECT quarter_start, avg(rating) AS g FROM fitted GROUP BY ALL),
users AS (SELECT quarter_start, user_id, avg(rating) AS u FROM fitted GROUP BY ALL),
items AS (
    SELECT quarter_start, item_id, avg({DEVIATION}) AS d
    FROM fitted JOIN users USING (quarter_start, user_id) GROUP BY ALL
)
SELECT quarter_start, count(*) AS n_rows, count(u) AS n_scored,
       avg(abs(rating - coalesce({BASELINE}, g))) FILTER (u IS NOT NULL) AS baseline_mae,
       avg(abs(rating - g)) FILTER (u IS NOT NULL) AS global_mae
FROM test LEFT JOIN overall USING (quarter_start)
LEFT JOIN users USING (quarter_start, user_id) LEFT JOIN items USING (quarter_start, item_id)
GROUP BY quarter_start"""


def _support_bucket_sql(count_col: str) -> str:
    return f"list_max([start FOR start IN [0, 1, 5, 20, 100] IF start <= coalesce({count_col}, 0)])"


ERROR_BY_SUPPORT = f"""
WITH {TRAIN}, {TEST}, {SCORED},
banded AS (
    SELECT *, {_support_bucket_sql("user_count")} AS user_band, {_support_bucket_sql("n")} AS item_band
    FROM scored
)
SELECT predictor, user_band, item_band, count(*) AS n_scored, avg(error) AS mae
FROM banded GROUP BY ALL"""

PREDICTION_CALIBRATION = f"""
WITH {TRAIN}, {TEST}, {SCORED}
SELECT floor(round(prediction, 9) * 2) / 2 AS band, count(*) AS n_scored,
       avg(prediction) AS mean_prediction, avg(rating) AS mean_rating, avg(error) AS mae,
       sqrt(avg(error * error)) AS rmse
FROM scored WHERE predictor = 'baseline' GROUP BY band"""

TUNE_POPULARITY_PENALTY = f"""
WITH {TRAIN}, {TEST}, {SCORED},
grid AS (
    SELECT amplitude::DOUBLE AS amplitude, steepness
    FROM (VALUES (0), (0.1), (0.2), (0.4)) AS a(amplitude), (VALUES (3), (10), (30)) AS s(steepness)
),
results AS (
    SELECT amplitude, steepness, sum(pair_rows * abs(rating - if(
        d IS NULL, g, prediction - coalesce(amplitude / (1 + exp(steepness * z - 1)), 0)
    ))) / sum(pair_rows) AS mae
    FROM grid, scored WHERE predictor = 'baseline' GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY round(mae, 9), amplitude, steepness)::INT AS rank
FROM grid LEFT JOIN results USING (amplitude, steepness)"""

PAIRED_PREDICTOR_COMPARISON = f"""
WITH {TRAIN}, {TEST}, {SCORED},
by_user AS (SELECT predictor, user_id, avg(error) AS mae FROM scored GROUP BY ALL),
gaps AS (
    SELECT a.predictor, a.mae - b.mae AS gap
    FROM by_user a JOIN by_user b ON a.user_id = b.user_id AND b.predictor = 'baseline'
)
SELECT predictor, count(gap) AS n_users, avg(gap) AS mean_gap,
       stddev_samp(gap) / sqrt(count(gap)) AS std_error, count(*) FILTER (gap < -1e-9) AS n_better
FROM predictors LEFT JOIN gaps USING (predictor) WHERE predictor <> 'baseline' GROUP BY predictor"""

HELDOUT_RANKING_QUALITY = f"""
WITH {TRAIN}, {TEST}, {SCORED},
gains AS (
    SELECT predictor, user_id, item_id, avg(rating) AS gain, any_value(prediction) AS prediction
    FROM scored WHERE u IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *,
           row_number() OVER (own ORDER BY round(prediction, 9) DESC, item_id) AS rank,
           row_number() OVER (own ORDER BY gain DESC) AS best_rank
    FROM gains WINDOW own AS (PARTITION BY predictor, user_id)
),
by_user AS (
    SELECT predictor, sum(gain / log2(rank + 1)) FILTER (rank <= 5)
               / sum(gain / log2(best_rank + 1)) FILTER (best_rank <= 5) AS ndcg
    FROM ranked GROUP BY predictor, user_id HAVING count(*) > 1
)
SELECT predictor, count(ndcg) AS n_users, avg(ndcg) AS mean_ndcg
FROM predictors LEFT JOIN by_user USING (predictor)
WHERE predictor IN ('item', 'baseline', 'popularity') GROUP BY predictor"""

RECOMMENDATION_HIT_RATE = f"""
WITH {TRAIN}, {TEST}, {MODEL}, {RATED},
likes AS (SELECT DISTINCT user_id, item_id FROM test SEMI JOIN users USING (user_id)
          WHERE rating >= 4),
fans AS (FROM users SEMI JOIN likes USING (user_id)),
{ranked_recommendations_sql("baseline", "popularity", "most_rated", served="fans")},
names(predictor) AS (VALUES ('baseline'), ('popularity'), ('most_rated')),
by_user AS (
    SELECT predictor, count(rank) AS hits, count(*) AS n_likes
    FROM (FROM likes, names) LEFT JOIN lists USING (predictor, user_id, item_id)
    GROUP BY predictor, user_id
)
SELECT predictor, count(hits) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
       avg(hits / 5) AS precision_at_5, avg(hits / n_likes) AS recall_at_5
FROM names LEFT JOIN by_user USING (predictor) GROUP BY predictor"""

RECOMMENDATION_EXPOSURE = f"""
WITH {TRAIN}, {MODEL}, {RATED}, {ranked_recommendations_sql("baseline", "popularity")}
SELECT item_id, n AS n_ratings, count(*) FILTER (predictor = 'baseline') AS baseline_lists,
       count(*) FILTER (predictor = 'popularity') AS popularity_lists,
       count(*) - count(DISTINCT user_id) AS both_lists
FROM lists JOIN items USING (item_id) GROUP BY item_id, n"""

DURATION_SUMMARY = """
WITH summary AS (
    SELECT predictor, count(*) AS n_runs, min(duration_us) AS min_us, max(duration_us) AS max_us,
           avg(duration_us) AS mean_us, stddev_pop(duration_us) AS stddev_us
    FROM predictor_runs
    WHERE predictor IS NOT NULL AND isfinite(duration_us) AND duration_us >= 0 GROUP BY predictor
)
SELECT *, mean_us / (SELECT nullif(mean_us, 0) FROM summary WHERE predictor = 'global')
    AS ratio_to_global
FROM summary"""

DURATION_RATIO = f"""
SELECT max(ratio_to_global) AS ratio FROM ({DURATION_SUMMARY}) WHERE predictor = 'baseline'"""
