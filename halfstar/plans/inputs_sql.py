"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The queries implement each definition naively, regardless of performance, to validate the
optimizations in the Spark jobs.
"""

HAS_IDS = "user_id IS NOT NULL AND item_id IS NOT NULL"
IS_VALID = f"{HAS_IDS} AND rating BETWEEN 1 AND 5"

TRAIN = f"train AS (SELECT * FROM ratings WHERE {IS_VALID})"
TEST = f"test AS (SELECT * FROM test_ratings WHERE {IS_VALID})"
TEST_PAIRS = f"test AS (SELECT * FROM test_ratings WHERE {HAS_IDS})"
FEED = (
    f"feed AS (SELECT DISTINCT * FROM rating_events WHERE kind = 'rate' AND {IS_VALID})"
)
LIKES = "likes AS (SELECT DISTINCT user_id, item_id FROM train WHERE rating >= 4)"


def _trim_sql(field: str) -> str:
    return rf"regexp_replace({field}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _parse_integer_sql(field: str) -> str:
    return f"if(regexp_full_match({field}, '[+-]?[0-9]+'), try_cast({field} AS BIGINT), NULL)"


def _parse_double_sql(field: str) -> str:
    is_numeric = rf"regexp_full_match({field}, '[+-]?[0-9]+(\.[0-9]+)?')"
    return f"if({is_numeric}, try_cast({field} AS DOUBLE), NULL)"


LINES = f"""
line_fields AS (
    SELECT *, [{_trim_sql("field")} FOR field IN string_split(line, chr(9))] AS fields
    FROM rating_lines
),
line_values AS (
    SELECT line_id, file_name, len(fields) AS n_fields, {_parse_integer_sql("fields[1]")} AS user_id,
           {_parse_integer_sql("fields[2]")} AS item_id, {_parse_double_sql("fields[3]")} AS rating
    FROM line_fields
),
collection AS (SELECT * FROM line_values WHERE {IS_VALID})"""

SHEET = f"""
sheet_parts AS (
    SELECT line_id, string_split(line, ',') AS parts FROM sheet_lines WHERE contains(line, ',')
),
sheet_fields AS (
    SELECT line_id, {_trim_sql("parts[1]")} AS item,
           {_trim_sql("array_to_string(parts[2:greatest(2, len(parts) - 1)], ',')")} AS title,
           if(len(parts) > 2, {_trim_sql("parts[-1]")}, NULL) AS stars
    FROM sheet_parts
),
sheet AS (
    SELECT line_id, 944::BIGINT AS user_id, {_parse_integer_sql("item")} AS item_id,
           nullif(title, '') AS title, {_parse_double_sql("stars")} AS rating
    FROM sheet_fields
),
personal AS (SELECT * FROM sheet WHERE {IS_VALID}),
sheet_titles AS (
    SELECT item_id, last(title ORDER BY line_id) AS title, count(*) AS n_lines
    FROM sheet WHERE item_id IS NOT NULL GROUP BY item_id
)"""

TRAIN_WITH_SHEET = f"""{LINES}, {SHEET},
train AS (
    SELECT user_id, item_id, rating FROM collection
    UNION ALL SELECT user_id, item_id, rating FROM personal
)"""


def room(value: str) -> str:
    """Build SQL for the distance from user mean `u` to the scale bound on the side of `value`."""
    return f"(CASE WHEN {value} > u THEN 5 - u WHEN {value} < u THEN u - 1 ELSE 1 END)"


def denormalize_sql(deviation: str) -> str:
    """Build SQL that converts a normalized `deviation` from user mean `u` back to a rating."""
    return f"(u + {deviation} * {room(f'u + {deviation}')})"


DEVIATION = f"((rating - u) / nullif({room('rating')}, 0))"
BASELINE = denormalize_sql("d")

# Model fitted on `train`: global mean g, user mean u, and item mean m, deviation d and count n.
MODEL = f"""
overall AS (SELECT avg(rating) AS g FROM train),
users AS (SELECT user_id, avg(rating) AS u, count(*) AS user_count FROM train GROUP BY user_id),
item_stats AS (
    SELECT item_id, count(*) AS n, avg(rating) AS m, avg({DEVIATION}) AS d
    FROM train JOIN users USING (user_id) GROUP BY item_id
),
item_bounds AS (
    SELECT *, min(n) OVER () AS min_count, max(n) OVER () AS max_count FROM item_stats
),
items AS (
    SELECT *, (n - min_count) / nullif(max_count - min_count, 0) AS z,
           coalesce(0.2 / (1 + exp(10 * z - 1)), 0) AS penalty
    FROM item_bounds
)"""

PREDICTORS = """
predictors(predictor) AS (VALUES ('global'), ('user'), ('item'), ('baseline'), ('popularity'))"""

# One row per `test` row and predictor, excluding null predictions.
SCORED = f"""{MODEL}, {PREDICTORS},
features AS (
    SELECT *, (SELECT g FROM overall) AS g
    FROM test LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
),
scored AS (
    SELECT *, abs(rating - prediction) AS error FROM (
        SELECT *, CASE
            WHEN predictor = 'global' THEN g
            WHEN predictor = 'user' THEN coalesce(u, g)
            WHEN predictor = 'item' THEN coalesce(m, g)
            WHEN u IS NULL THEN NULL
            WHEN d IS NULL THEN g
            WHEN predictor = 'baseline' THEN {BASELINE}
            ELSE {BASELINE} - penalty
        END AS prediction, count(*) OVER (PARTITION BY predictor, user_id, item_id) AS pair_rows
        FROM features, predictors
    ) WHERE prediction IS NOT NULL
)"""

# Mean absolute error (MAE) of each predictor on `test`.
ERRORS = f"""{SCORED},
errors AS (
    SELECT predictor, coalesce(sum(weight), 0)::BIGINT AS n_scored,
           sum(weight * error) / sum(weight) AS mae
    FROM predictors LEFT JOIN (
        SELECT *, if(predictor = 'global', 1, pair_rows) AS weight FROM scored
    ) USING (predictor)
    GROUP BY predictor
)"""

# Summary statistics of the per-user and per-item mean ratings in `train`.
MEAN_SPREAD = """
means AS (
    SELECT 'users' AS side, avg(rating) AS mean, count(*) AS n FROM train GROUP BY user_id
    UNION ALL SELECT 'items', avg(rating), count(*) FROM train GROUP BY item_id
),
offsets AS (SELECT *, mean - (SELECT avg(rating) FROM train) AS gap FROM means),
spread AS (
    SELECT side, (SELECT avg(rating) FROM train) AS global_mean, count(mean) AS n_keys,
           min(mean) AS min_mean, max(mean) AS max_mean, avg(mean) AS mean_of_means,
           avg((abs(gap) < 0.5)::INT) AS close_ratio, bool_and(abs(gap) < 0.5) AS all_close
    FROM (VALUES ('users'), ('items')) AS sides(side) LEFT JOIN offsets USING (side)
    GROUP BY side
)"""

# Mean deviation x per user-item pair, and cosine similarity of items with 3+ users in common.
PAIR_DEVIATIONS = f"""
links AS (
    SELECT user_id, item_id, avg({DEVIATION}) AS x
    FROM train JOIN users USING (user_id) GROUP BY ALL
)"""
ITEM_COSINES = f"""{PAIR_DEVIATIONS},
vectors AS (SELECT item_id, sqrt(sum(x * x)) AS norm, avg(x) AS mean_x FROM links GROUP BY ALL),
normed AS (SELECT * FROM links JOIN vectors USING (item_id) WHERE norm >= 1e-9),
cosines AS (
    SELECT a.item_id, b.item_id AS neighbor_id, count(*) AS n_common,
           sum(a.x * b.x) / any_value(a.norm * b.norm) AS similarity
    FROM normed a JOIN normed b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY ALL HAVING count(*) >= 3
)"""

_LIST_SCORES = {
    "baseline": BASELINE,
    "popularity": f"{BASELINE} - penalty",
    "most_rated": "n",
}


def ranked_recommendations_sql(
    *predictors: str, served: str = "users", n: int | None = 5
) -> str:
    """Build the `lists` CTE, which scores and ranks the unrated items of each user in `served`."""
    scored_sql = " UNION ALL ".join(
        f"SELECT user_id, '{name}' AS predictor, item_id, {_LIST_SCORES[name]} AS prediction"
        " FROM unrated"
        for name in predictors
    )
    return f"""
unrated AS (
    SELECT * FROM (SELECT user_id, u, item_id, d, n, penalty FROM {served}, items)
    ANTI JOIN rated USING (user_id, item_id)
),
lists AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, predictor ORDER BY round(prediction, 9) DESC, item_id
    )::INT AS rank
    FROM ({scored_sql}) {f"QUALIFY rank <= {n}" if n else ""}
)"""


RATED = "rated AS (SELECT user_id, item_id FROM train)"
OWNER = "(SELECT * FROM users WHERE user_id = 944)"
