"""Evaluate trained models on held-out ratings or against brute-force results."""

import numpy as np
import pyarrow as pa
import pytest

from halfstar.operators import segments
from halfstar.plans.inputs_sql import SCORED, TEST, TRAIN
from tests.compare import run_sql


def join_predictions_with_actuals(predictions, data_dir):
    """Join held-out ratings for known users and items with the baseline and job predictions."""
    return run_sql(
        f"""WITH {TRAIN}, {TEST}, {SCORED}
        SELECT result.*, rating, u, m, scored.prediction AS baseline,
               (SELECT avg((rating >= 4)::INT) FROM train) AS like_share
        FROM scored LEFT JOIN result USING (user_id, item_id)
        WHERE predictor = 'baseline' AND m IS NOT NULL""",
        data_dir,
        result=predictions.toArrow(),
    ).to_pandas()


def mae(df, prediction_col):
    return (df[prediction_col] - df.rating).abs().mean(skipna=False)


def test_empty_cluster_centers_are_replaced(spark):
    profiles = spark.range(5).selectExpr("array(id / 4, 1 - id / 4) AS profile")
    centers = segments.fill_empty_segments(
        profiles, [[9.0, 9.0], [0.0, 1.0], [0.0, 1.0]], 3
    )
    assert centers == [[0, 1], [1, 0], [0.5, 0.5]]


def create_vectors_df(spark, id_col, vectors):
    return spark.createDataFrame(
        pa.table({id_col: range(len(vectors)), "vector": list(vectors)})
    )


def brute_force_top_n(scores, n):
    return [
        (query, rank, int(target))
        for query, row in enumerate(scores.round(9))
        for rank, target in enumerate(np.argsort(-row, kind="stable")[:n], 1)
        if np.isfinite(row[target])
    ]
