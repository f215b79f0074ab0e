"""DuckDB reference queries for the jobs in `reports`."""

from halfstar.plans.inputs_sql import (
    ERRORS,
    LINES,
    MODEL,
    OWNER,
    RATED,
    MEAN_SPREAD,
    TRAIN,
    TRAIN_WITH_SHEET,
    ranked_recommendations_sql,
)

STATISTICS_REPORT = (
    f"WITH {LINES}, train AS (FROM collection), {MEAN_SPREAD} FROM spread"
)

PREDICTION_REPORT = f"""
WITH {LINES},
train AS (FROM collection WHERE file_name = 'train'),
test AS (FROM collection WHERE file_name = 'test'),
{ERRORS}
FROM errors"""

RECOMMENDATION_REPORT = f"""
WITH {TRAIN_WITH_SHEET}, {MODEL}, {RATED}, {ranked_recommendations_sql("baseline", "popularity", served=OWNER)}
SELECT predictor, rank, item_id, title, prediction
FROM lists LEFT JOIN sheet_titles USING (item_id)"""

WRITE_REPORT_JSON = f"WITH {TRAIN}, {MEAN_SPREAD} FROM spread"
