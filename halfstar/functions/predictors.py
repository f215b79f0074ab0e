"""The five built-in predictors, as column expressions over user and item statistics."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, exp, isnotnull, lit, try_divide, when

from halfstar.functions.scale import FIVE_STAR_SCALE, RatingScale


def relative_popularity(count: Column, min_count: Column, max_count: Column) -> Column:
    """Min-max scale an item's rating count to [0, 1]. Return null if min and max are equal."""
    return try_divide(count - min_count, max_count - min_count)


@dataclass(frozen=True)
class PopularityPenalty:
    """A logistic penalty that lowers the predictions for rarely rated items."""

    amplitude: float = 0.2
    steepness: float = 10.0

    def at(self, popularity: Column) -> Column:
        """Return the penalty for a relative popularity, or 0 if it is null (all counts equal)."""
        penalty = self.amplitude / (1 + exp(self.steepness * popularity - 1))
        return coalesce(penalty, lit(0.0))


DEFAULT_PENALTY = PopularityPenalty()


@dataclass(frozen=True)
class Predictions:
    """Predictions for rows with `user_mean`, `item_mean`, `item_deviation` and `item_count`.

    These columns are null for users or items with no training ratings. A null prediction means
    that the predictor does not score the row.
    """

    global_mean: Column
    min_count: Column
    max_count: Column
    scale: RatingScale = FIVE_STAR_SCALE

    @cached_property
    def baseline(self) -> Column:
        """The user's mean rating, adjusted by the item's mean deviation."""
        return self._for_known_users(self._moved_mean)

    def penalized(self, penalty: PopularityPenalty = DEFAULT_PENALTY) -> Column:
        """Return the baseline minus the item's penalty. Not clamped, so it may be out of range."""
        return self._for_known_users(self._moved_mean - penalty.at(self._popularity))

    def by_name(self) -> dict[str, Column]:
        """Return all five predictions, keyed by the predictor names used in reports."""
        return {
            "global": self.global_mean,
            "user": coalesce("user_mean", self.global_mean),
            "item": coalesce("item_mean", self.global_mean),
            "baseline": self.baseline,
            "popularity": self.penalized(),
        }

    @cached_property
    def _moved_mean(self) -> Column:
        return self.scale.rating_at(col("item_deviation"), col("user_mean"))

    @cached_property
    def _popularity(self) -> Column:
        return relative_popularity(col("item_count"), self.min_count, self.max_count)

    def _for_known_users(self, prediction: Column) -> Column:
        """Return null for unknown users. Unknown items get the global mean, not the user mean."""
        return when(isnotnull("user_mean"), coalesce(prediction, self.global_mean))
