"""Split a Parquet rating history into train and test text files for the prediction report."""

import logging
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from halfstar.functions.scale import FIVE_STAR_SCALE, RatingScale
from halfstar.operators import quality
from halfstar.operators.cleaning import PAIR_KEY, has_ids, filter_valid_ratings
from halfstar.operators.holdout import DEFAULT_HOLDOUT_FRACTION, hold_out_latest
from halfstar.sources import text
from halfstar.sources.scratch import materialize
from halfstar.sources.store import TableStore
from halfstar.sources.tables import SCHEMAS

log = logging.getLogger(__name__)


def split_ratings(
    spark: SparkSession,
    ratings: str,
    output_dir: str,
    share: Fraction = DEFAULT_HOLDOUT_FRACTION,
    scale: RatingScale = FIVE_STAR_SCALE,
) -> DataFrame:
    """Write train and test text files, holding out each user's latest ratings.

    The store in `output_dir` records their directories under the metadata keys `train` and `test`,
    and keeps invalid rows in its `quarantine` table. Nothing is published if a user-item pair
    appears in both splits. Returns the ratings as read back from the files.
    """
    raw_df = spark.read.schema(SCHEMAS["ratings"]).parquet(ratings)
    split_df = materialize(hold_out_latest(filter_valid_ratings(raw_df, scale), share))
    reason = when(~has_ids(), "missing_id").when(scale.contains(col("rating")), None)
    rejected_df = raw_df.withColumn("reason", reason.otherwise("bad_rating")).dropna(
        subset="reason"
    )

    with TableStore(spark, output_dir).publishing() as txn:

        def export_and_reload(name: str, df: DataFrame) -> DataFrame:
            txn.export(name, df.select(text.format_rating_line()), "text")
            stored_df = text.read_ratings(spark, txn.exported(name), scale=scale)
            return stored_df.select(*PAIR_KEY, lit(name).alias("file_name"), "rating")

        train_df = export_and_reload("train", split_df.where(~col("is_held_out")))
        combined_df = train_df.union(
            export_and_reload("test", split_df.where(col("is_held_out")))
        )
        quality.enforce_checks(quality.check_unique_pairs(combined_df))
        txn.replace("quarantine", rejected_df)
    log.info(
        "train is in %s and test in %s", txn.exported("train"), txn.exported("test")
    )
    return combined_df
