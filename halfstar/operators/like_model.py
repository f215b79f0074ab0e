"""Predict the probability that a user likes an item by logistic regression on their biases."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, exp, isnull, lit, rint

from halfstar.functions.numeric import double
from halfstar.functions.scale import LIKE_THRESHOLD
from halfstar.operators.alternating import Biases
from halfstar.operators.factors import quick_biases
from halfstar.operators.skew import Lookup, join_lookups
from halfstar.sources.scratch import materialize
from halfstar.sources.store import Transaction, Snapshot

_BIAS_COLUMNS = ["user_bias", "item_bias"]


@dataclass(frozen=True)
class LikeModel:
    """Logistic model whose log-odds are `intercept` plus the biases weighted by `slopes`."""

    users: Lookup
    items: Lookup
    intercept: float
    slopes: dict[str, float]

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        threshold: float = LIKE_THRESHOLD,
        bias_step: float | None = None,
    ) -> "LikeModel":
        """Fit the model, labeling ratings of at least `threshold` as positive.

        With a `bias_step` such as 0.02, the training biases are quantized to its multiples.
        Duplicate examples are merged into weighted rows, so the regression iterates over few rows.
        """
        biases = quick_biases(ratings)
        examples = materialize(
            _build_training_examples(ratings, biases, threshold, bias_step)
        )
        features = examples.withColumn(
            "features", array_to_vector(array(*_BIAS_COLUMNS))
        )
        lr_model = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-5).fit(
            features
        )
        slopes = dict(zip(_BIAS_COLUMNS, lr_model.coefficients.toArray().tolist()))
        return cls(biases.users, biases.items, lr_model.intercept, slopes)

    @classmethod
    def load(cls, snapshot: Snapshot) -> "LikeModel":
        """Load a model written by `save`."""
        users = Lookup.load(snapshot, "users")
        items = Lookup.load(snapshot, "items")
        return cls(users, items, snapshot.facts["intercept"], snapshot.facts["slopes"])

    def save(self, txn: Transaction) -> None:
        """Write the lookups and coefficients needed for scoring to `txn`."""
        self.users.save(txn, "users")
        self.items.save(txn, "items")
        txn.facts.update(intercept=self.intercept, slopes=self.slopes)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `is_cold` and `probability`. Unknown users and items get a bias of zero."""
        terms = (
            slope * coalesce(bias, lit(0.0)) for bias, slope in self.slopes.items()
        )
        log_odds = sum(terms, lit(self.intercept))
        return join_lookups(pairs, self.users, self.items).select(
            *pairs.columns,
            (isnull("user_bias") | isnull("item_bias")).alias("is_cold"),
            (1 / (1 + exp(-log_odds))).alias("probability"),
        )


def _build_training_examples(
    ratings: DataFrame, biases: Biases, threshold: float, step: float | None
) -> DataFrame:
    """Build weighted training examples with leave-one-out biases.

    Including an example's own rating in its biases would leak the label and make the model
    overconfident on new pairs.
    """
    item_residual = col("rating") - double(biases.global_mean) - col("item_bias")
    residuals = {"item": item_residual, "user": item_residual - col("user_bias")}

    def compute_loo_bias(entity: str) -> Column:
        damped_count = col(f"{entity}_count") - 1 + biases.damping
        bias = col(f"{entity}_bias") - residuals[entity] / damped_count
        return (rint(bias / step) * step if step else bias).alias(f"{entity}_bias")

    label = (col("rating") >= threshold).cast("double").alias("label")
    observed = (
        biases.items.attach_to(biases.users.attach_to(ratings))
        .groupBy(compute_loo_bias("user"), compute_loo_bias("item"), label)
        .agg(count("*").alias("weight"))
    )
    # Laplace smoothing: one zero-bias example per label keeps the odds finite if all labels match.
    prior = ratings.sparkSession.range(2, numPartitions=1)
    return observed.union(prior.select(lit(0.0), lit(0.0), "id", lit(1)))
