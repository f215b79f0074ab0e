"""The baseline model: user and item statistics used by the five built-in predictors."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, isnotnull, lit, try_divide

from halfstar.functions.numeric import EPSILON, double
from halfstar.functions.predictors import Predictions
from halfstar.functions.scale import FIVE_STAR_SCALE, RatingScale
from halfstar.operators.cleaning import PAIR_KEY, RATING_COLUMNS
from halfstar.operators.skew import Lookup, join_lookups


def compute_user_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate each user's ratings into `user_count` and `user_sum`."""
    return ratings.groupBy("user_id").agg(
        count("*").alias("user_count"), F.sum("rating").alias("user_sum")
    )


def build_user_lookup(user_totals: DataFrame) -> Lookup:
    """Build a lookup of `user_totals` with `user_mean`, computing the global mean in the same pass."""
    return Lookup.build(
        user_totals.withColumn("user_mean", col("user_sum") / col("user_count")),
        ["user_id"],
        "user_count",
        global_mean=F.sum("user_sum") / F.sum("user_count"),
    )


def build_item_lookup(item_stats: DataFrame) -> Lookup:
    """Build a lookup of `item_stats`, computing the minimum `item_count` in the same pass."""
    return Lookup.build(
        item_stats, ["item_id"], "item_count", min_count=F.min("item_count")
    )


def with_user_mean(ratings: DataFrame, users: Lookup | None = None) -> DataFrame:
    """Add `user_mean` to each rating, reusing the fitted `users` lookup if provided."""
    users = users or build_user_lookup(compute_user_totals(ratings))
    return users.select("user_mean").sized().attach_to(ratings)


def normalized_deviations(
    ratings: DataFrame, scale: RatingScale = FIVE_STAR_SCALE
) -> DataFrame:
    """Return each rating with its `user_mean`, `scale` and normalized `deviation`.

    The `scale` column is the distance from the user mean to the end of the rating scale on the
    rating's side. `deviation` is the rating's offset from that mean, divided by that distance.
    """
    offset = col("rating") - col("user_mean")
    scale_factor = scale.room(offset, col("user_mean"), slack=EPSILON)
    return with_user_mean(ratings).select(
        *RATING_COLUMNS,
        "user_mean",
        scale_factor.alias("scale"),
        try_divide(offset, scale_factor).alias("deviation")
    )


def pair_deviations(
    ratings: DataFrame,
    users: Lookup | None = None,
    scale: RatingScale = FIVE_STAR_SCALE,
) -> DataFrame:
    """Compute the mean normalized `deviation` for each distinct user-item pair."""
    deviation = scale.deviation(col("rating"), col("user_mean"))
    return (
        with_user_mean(ratings, users)
        .groupBy(*PAIR_KEY)
        .agg(avg(deviation).alias("deviation"))
    )


@dataclass(frozen=True)
class BaselineModel:
    """Statistics fitted on a set of ratings.

    `users` holds `user_count`, `user_sum` and `user_mean`. `items` holds `item_count`, `item_mean`
    and `item_deviation`, the mean normalized deviation of the item's ratings.
    """

    users: Lookup
    items: Lookup
    scale: RatingScale = FIVE_STAR_SCALE

    @classmethod
    def fit(
        cls, ratings: DataFrame, scale: RatingScale = FIVE_STAR_SCALE
    ) -> "BaselineModel":
        """Fit the model in two passes over `ratings`, one for the users and one for the items."""
        users = build_user_lookup(compute_user_totals(ratings))
        item_stats = (
            with_user_mean(ratings, users)
            .groupBy("item_id")
            .agg(
                count("*").alias("item_count"),
                avg("rating").alias("item_mean"),
                avg(scale.deviation(col("rating"), col("user_mean"))).alias(
                    "item_deviation"
                ),
            )
        )
        return cls(users, build_item_lookup(item_stats), scale)

    @property
    def n_ratings(self) -> int:
        """The number of training ratings."""
        return self.users.totals["total_weight"]

    @property
    def global_mean(self) -> Column:
        """The mean of the training ratings as a literal, or null if there are none."""
        return double(self.users.totals["global_mean"])

    @cached_property
    def predictions(self) -> Predictions:
        """The predictors, as expressions over the columns that `with_statistics` adds."""
        metrics = self.items.totals
        return Predictions(
            self.global_mean,
            double(metrics["min_count"]),
            double(metrics["max_weight"]),
            self.scale,
        )

    def with_statistics(self, pairs: DataFrame) -> DataFrame:
        """Join user and item statistics to each row, with nulls for unknown users or items."""
        return join_lookups(pairs, self.users, self.items)

    def score(self, pairs: DataFrame, prediction: Column) -> DataFrame:
        """Add a `prediction` column from one of `predictions`, dropping rows where it is null."""
        scored = self.with_statistics(pairs).select(
            *pairs.columns, prediction.alias("prediction")
        )
        return scored.where(isnotnull("prediction"))

    def describe(self) -> DataFrame:
        """Return the model as one table, with a global row and one row per user and per item."""
        null_deviation = double(None)
        global_stats = self.users.rows.agg(
            coalesce(F.sum("user_count"), lit(0)).alias("n")
        ).select(
            lit("global"), lit(0).cast("bigint"), "n", self.global_mean, null_deviation
        )
        user_stats = self.users.rows.select(
            lit("user"), "user_id", "user_count", "user_mean", null_deviation
        )
        item_stats = self.items.rows.select(
            lit("item"), "item_id", "item_count", "item_mean", "item_deviation"
        )
        all_stats = global_stats.union(user_stats).union(item_stats)
        return all_stats.toDF("side", "id", "n_ratings", "mean_rating", "deviation")
