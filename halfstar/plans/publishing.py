"""Jobs that export files and change sets to downstream systems.

Text is exported to a new directory in the job's store, and its path is recorded in the store
metadata. A rerun therefore replaces all of a job's files atomically, and a failed run leaves the
previous files in place.
"""

import logging
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, when

from halfstar.operators import current
from halfstar.operators.baseline import BaselineModel
from halfstar.operators.catalog import with_titles_broadcast
from halfstar.operators.cleaning import PAIR_KEY
from halfstar.operators.holdout import DEFAULT_HOLDOUT_FRACTION
from halfstar.operators.starter import select_max_coverage_items
from halfstar.operators.top_lists import built_in_scores, top_unrated
from halfstar.plans import inputs, text_split
from halfstar.sources import text
from halfstar.sources.scratch import materialize
from halfstar.sources.store import Snapshot
from halfstar.sources.tables import read_table

log = logging.getLogger(__name__)


def split_rating_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: Fraction = DEFAULT_HOLDOUT_FRACTION,
) -> DataFrame:
    """Write train and test text files, holding out the latest `share` of each user's ratings."""
    store_path = inputs.open_output_store(spark, output_dir).path
    return text_split.split_ratings(
        spark, f"{data_dir}/ratings.parquet", store_path, share
    )


def make_starter_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int = 20
) -> DataFrame:
    """Select movies for maximum user coverage and list them first on a blank sheet of all movies."""
    catalog = inputs.movies(spark, data_dir)
    selected_items = select_max_coverage_items(
        inputs.history(spark, data_dir), catalog, n
    )
    entries = catalog.join(selected_items, "item_id", "left").orderBy(
        asc_nulls_last("rank"), "item_id"
    )
    with inputs.open_output_store(spark, output_dir).publishing() as txn:
        txn.export("sheet", entries.select(text.format_blank_sheet_line()), "text")
        txn.replace("picks", with_titles_broadcast(selected_items, catalog))
    log.info("the sheet is in %s", txn.exported("sheet"))
    return txn.read("picks")


def publish_recommendation_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int = 5
) -> DataFrame:
    """Apply rating events and return the recommendations added, dropped or moved for each user.

    The first run loads the rating history and stores its recommendations. Every run then applies
    the events, refits the baseline, and upserts only the `changes` into the `lists` table.
    """
    store = inputs.open_output_store(spark, output_dir)
    if not store.exists():
        with store.publishing() as txn:
            current.load_history(txn, inputs.history(spark, data_dir))
            txn.replace("lists", _compute_recommendations(txn, n))
    with store.publishing() as txn:
        current.apply_events(txn, read_table(spark, data_dir, "rating_events"))
        txn.replace(
            "changes",
            _diff_recommendations(txn.read("lists"), _compute_recommendations(txn, n)),
        )
        rank_updates = txn.read("changes").select(
            *PAIR_KEY, col("new_rank").alias("rank")
        )
        txn.upsert("lists", rank_updates, PAIR_KEY, deleted_if_null="rank")
    return txn.read("changes")


def _compute_recommendations(version: Snapshot, n: int) -> DataFrame:
    ratings = materialize(current.get_current_ratings(version).drop("rated_at"))
    model = BaselineModel.fit(ratings)
    return top_unrated(model, ratings, built_in_scores(model, "baseline"), n).select(
        *PAIR_KEY, "rank"
    )


def _diff_recommendations(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    old_rank = col("old.rank")
    new_rank = col("new.rank")
    change_type = (
        when(old_rank.isNull(), "added")
        .when(new_rank.isNull(), "dropped")
        .otherwise("moved")
    )
    return (
        old_df.alias("old")
        .join(new_df.alias("new"), PAIR_KEY, "full")
        .where(~old_rank.eqNullSafe(new_rank))
        .select(
            *PAIR_KEY,
            change_type.alias("change"),
            old_rank.alias("old_rank"),
            new_rank.alias("new_rank"),
        )
    )
