"""Operators that join ratings with the item catalog. `catalog` has one `title` per `item_id`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    sha2,
    trim,
    when,
)

from halfstar.functions.numeric import order_by_score_desc
from halfstar.functions.text import normalize_title, extract_release_year
from halfstar.operators.popularity import item_popularity
from halfstar.operators.ranking import top_per_group
from halfstar.operators.skew import Lookup
from halfstar.sources.scratch import materialize


def with_titles(
    df: DataFrame,
    catalog: DataFrame,
    join_key: str = "item_id",
    title_col: str = "title",
) -> DataFrame:
    """Add each item's title as `title_col`, after `join_key`. Items not in the catalog get null."""
    columns = list(df.columns)
    columns.insert(columns.index(join_key) + 1, title_col)
    titles = catalog.select("item_id", "title").toDF(join_key, title_col)
    return df.join(titles, join_key, "left").select(*columns)


def with_titles_broadcast(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Apply `with_titles` to a small materialized table, scanning the catalog without shuffling it."""
    return with_titles(df, catalog.join(df.select("item_id"), "item_id", "left_semi"))


def find_catalog_issues(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find items that are rated but missing from the catalog, have no ratings, or have no title."""
    titles = catalog.select("item_id", trim(coalesce("title", lit(""))).alias("title"))
    issue_type = (
        when(isnull("title"), "unlisted")
        .when(isnull("n_ratings"), "unrated")
        .when(col("title") == "", "untitled")
    )
    return (
        item_popularity(ratings)
        .join(titles, "item_id", "full")
        .select("item_id", issue_type.alias("problem"), "n_ratings")
        .where(isnotnull("problem"))
        .fillna({"n_ratings": 0})
    )


def find_duplicate_titles(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find items with duplicate titles, with the pooled rating count and mean of each group.

    Full titles are compared by SHA-256 digest to avoid shuffling long strings.
    """
    title = normalize_title(col("title"))
    digests = catalog.select(
        "item_id", when(title != "", sha2(title, 256)).alias("digest")
    )
    items = materialize(digests.join(_item_totals(ratings), "item_id", "left"))
    titled_items = items.where(isnotnull("digest"))
    groups = titled_items.groupBy("digest").agg(
        F.min("item_id").alias("group_id"),
        count("*").alias("n_items"),
        coalesce(F.sum("n_ratings"), lit(0)).alias("pooled_count"),
        (F.sum("total") / F.sum("n_ratings")).alias("pooled_mean"),
    )
    duplicate_groups = Lookup.build(
        groups.where(col("n_items") > 1), ["digest"], "n_items"
    )
    return duplicate_groups.attach_to(titled_items.select("item_id", "digest")).drop(
        "digest"
    )


def top_by_decade(
    ratings: DataFrame, catalog: DataFrame, n: int = 10, prior_count: int = 20
) -> DataFrame:
    """Return the top `n` items for each release decade.

    An item's score is its Bayesian average: its mean after adding `prior_count` ratings at the
    global mean. This keeps items with only a few high ratings from ranking first.
    """
    item_totals = _item_totals(ratings)
    global_mean = item_totals.agg(F.sum("total") / F.sum("n_ratings")).scalar()
    year = extract_release_year(col("title"))
    items_with_decade = catalog.withColumn("decade", year - year % 10).where(
        isnotnull("decade")
    )
    score = (col("total") + prior_count * global_mean) / (
        col("n_ratings") + prior_count
    )
    scored = item_totals.join(items_with_decade, "item_id").withColumn("score", score)
    return top_per_group(scored, ["decade"], order_by_score_desc("score"), n).select(
        "decade", "rank", "item_id", "title", "n_ratings", "score"
    )


def _item_totals(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("item_id").agg(
        count("*").alias("n_ratings"), F.sum("rating").alias("total")
    )
