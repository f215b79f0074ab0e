"""User-level bootstrap confidence interval for the baseline's mean absolute error."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile, pmod

from halfstar.functions.numeric import double, fast_round
from halfstar.operators.baseline import BaselineModel
from halfstar.operators.evaluation import pair_errors
from halfstar.sources.scratch import materialize_with_metrics

# Target block size for partitioning users. Blocks grow beyond it once `MAX_BLOCKS` is reached.
USERS_PER_BLOCK = 2048
MAX_BLOCKS = 8192
# Round results to this many decimals so that they do not depend on summation order.
_DECIMALS = 12


def mae_interval(
    model: BaselineModel,
    test: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Return one row with the scored user count and the baseline's `mae`, `mae_low` and `mae_high`.

    Users are resampled, not ratings, because the errors of one user are not independent. The
    result depends on the data and the `seed`, but not on how the data is partitioned.
    """
    scored = model.score(test, model.predictions.baseline)
    n_rows = col("pair_rows")
    mae = F.sum("error") / F.sum("weight")
    user_errors, metrics = materialize_with_metrics(
        pair_errors(scored, {"sum": col("prediction")})
        .groupBy("user_id")
        .agg(
            F.sum(n_rows * col("error_sum")).alias("error"),
            F.sum(n_rows * n_rows).alias("weight"),
        ),
        n_users=count("*"),
        mae=mae,
    )
    block_sums = _compute_resample_sums(
        user_errors, metrics["n_users"], n_resamples, seed
    )
    resamples = block_sums.groupBy("resample").agg(mae.alias("mae"))
    tail_probability = (1 - confidence) / 2
    return resamples.agg(
        lit(metrics["n_users"]).cast("bigint").alias("n_users"),
        fast_round(double(metrics["mae"]), _DECIMALS).alias("mae"),
        fast_round(percentile("mae", tail_probability), _DECIMALS).alias("mae_low"),
        fast_round(percentile("mae", 1 - tail_probability), _DECIMALS).alias(
            "mae_high"
        ),
    )


def _compute_resample_sums(
    user_errors: DataFrame, n_users: int, n_resamples: int, seed: int
) -> DataFrame:
    """Sum the `error` and `weight` of the sampled users for each `resample` and block.

    Each resample draws `n_users` individual users with replacement. A multinomial draw first sets
    the sample size of each block, and each block then samples that many of its own users. The two
    stages together have exactly the same distribution as sampling from all users at once.
    """
    n_blocks = min(MAX_BLOCKS, 1 + n_users // USERS_PER_BLOCK)
    blocks = user_errors.withColumn(
        "block", pmod(F.hash("user_id"), lit(n_blocks))
    ).groupBy("block")
    block_sizes = dict(blocks.count().collect())
    probabilities = [
        block_sizes.get(block, 0) / max(1, n_users) for block in range(n_blocks)
    ]
    draws = np.random.default_rng(seed).multinomial(n_users, probabilities, n_resamples)
    draws_by_block = user_errors.sparkSession.sparkContext.broadcast(
        draws.T.astype(np.int32)
    )

    def resample_block(block_users: pa.Table) -> pa.Table:
        block = block_users["block"][0].as_py()
        block_users = block_users.sort_by("user_id")
        errors = block_users["error"].to_numpy()
        weights = block_users["weight"].to_numpy()
        rng = np.random.default_rng([seed, block + 1])
        sums = []
        for resample, n_draws in enumerate(draws_by_block.value[block]):
            sample_indices = rng.integers(len(block_users), size=n_draws)
            sums.append(
                (resample, errors[sample_indices].sum(), weights[sample_indices].sum())
            )
        return pa.table(list(zip(*sums)), ["resample", "error", "weight"])

    return blocks.applyInArrow(
        resample_block, "resample bigint, error double, weight bigint"
    )
