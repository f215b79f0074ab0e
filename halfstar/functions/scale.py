"""Rating scale bounds and normalization of ratings relative to each user's mean."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, when

# The lowest rating that counts as liking an item.
LIKE_THRESHOLD = 4.0


@dataclass(frozen=True)
class RatingScale:
    """The minimum and maximum rating that a user can give."""

    low: float = 1.0
    high: float = 5.0

    def __post_init__(self) -> None:
        if not self.low < self.high:
            raise ValueError(
                f"a rating scale cannot run from {self.low} to {self.high}"
            )

    def contains(self, value: Column, slack: float = 0.0) -> Column:
        """Return whether `value` is in range, with a tolerance of `slack`. False for NaN."""
        return value.between(self.low - slack, self.high + slack)

    def clamp(self, value: Column) -> Column:
        """Clamp `value` to the scale bounds, preserving nulls."""
        return (
            when(value < self.low, self.low)
            .when(value > self.high, self.high)
            .otherwise(value)
        )

    def room(self, offset: Column, user_mean: Column, slack: float = 0.0) -> Column:
        """Return the distance from `user_mean` to the scale bound in the direction of `offset`.

        An offset within `slack` of zero has no direction, so the result is 1.
        """
        return (
            when(offset > slack, self.high - user_mean)
            .when(offset < -slack, user_mean - self.low)
            .otherwise(1.0)
        )

    def deviation(self, rating: Column, user_mean: Column) -> Column:
        """Normalize `rating - user_mean` by the mean's distance to the scale bound on that side.

        The result is in [-1, 1] for in-range ratings. It is null if the distance is zero, which
        can only happen for an out-of-range rating.
        """
        offset = rating - user_mean
        return try_divide(offset, self.room(offset, user_mean))

    def rating_at(self, deviation: Column, user_mean: Column) -> Column:
        """Convert a normalized `deviation` back to a rating, given the user's mean."""
        return user_mean + deviation * self.room(deviation, user_mean)


FIVE_STAR_SCALE = RatingScale()
