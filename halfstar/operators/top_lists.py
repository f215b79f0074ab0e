"""Exact top-n recommendations for all users, without scoring every user-item pair.

A built-in predictor depends on a user only through their mean rating, so users with the same mean
share one item ranking (a "chart"). A user's top-n list is that ranking minus their rated items.

Rankings are cheap to compute because an item's score is linear in the user's mean. An item that is
outscored by enough others at both bounds of a range of means is dominated across the whole range,
so it is pruned for that range. The few users who have rated nearly all of their ranking are retried
at greater depth until their lists are complete, so no result is truncated.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    max_by,
    pmod,
    struct,
    when,
)

from halfstar.functions.numeric import EPSILON, order_by_score_desc
from halfstar.operators.baseline import BaselineModel
from halfstar.operators.catalog import with_titles
from halfstar.operators.cleaning import PAIR_KEY
from halfstar.operators.ranking import top_per_group
from halfstar.operators.skew import Lookup, choose_num_partitions, sized
from halfstar.sources.scratch import materialize, materialize_with_metrics

# Positions in a first-pass ranking must fit in a 64-bit mask.
FIRST_DEPTH = 32
DEPTH_GROWTH = 16
# Depth grows faster as long as the total candidate rows for pending users stay within this limit.
CHEAP_OFFERS = 1_000_000
MEAN_RANGES = 8
# Shortlists are pruned further when their total row count exceeds this multiple of the depth.
LONG_SHORTLISTS = 64

_LIST = ["user_id", "predictor"]
_CHART = ["user_mean", "predictor"]
_RANGE = ["range", "predictor"]
_COLUMNS = ["user_id", "predictor", "rank", "item_id", "prediction"]


def built_in_scores(model: BaselineModel, *names: str) -> dict[str, Column]:
    """Return the named predictors' score expressions. `most_rated` is the item's rating count."""
    scores = model.predictions.by_name() | {
        "most_rated": col("item_count").cast("double")
    }
    return {name: scores[name] for name in names}


def top_unrated(
    model: BaselineModel,
    rated: DataFrame,
    scores: Mapping[str, Column],
    n: int = 5,
    users: Lookup | None = None,
    catalog: DataFrame | None = None,
    shortlists: DataFrame | None = None,
) -> DataFrame:
    """Return the model's top `n` items for each user and score, excluding the pairs in `rated`.

    Each score is an expression over item statistics that is linear in `user_mean`. `users` holds
    the `user_mean` of the target users and defaults to all users in the model. Ties are broken by
    lowest item id, and a list is shorter than `n` only if too few unrated items remain. Passing a
    `catalog` adds titles. With `shortlists` from `precompute_shortlists`, the full item table is
    scanned only for users who need a deeper ranking.
    """
    search = _TopNSearch(
        _Charts(model, _score_by_predictor(scores)), rated.select(*PAIR_KEY), n, catalog
    )
    predictor = explode(lit(list(scores))).alias("predictor")
    requests = (users or model.users).select("user_mean", predictor)

    depth = max(FIRST_DEPTH, 2 * n)
    if depth == FIRST_DEPTH:
        completed, pending, n_pending = search.serve_from_first_charts(
            requests, shortlists
        )
    else:
        completed, pending, n_pending = search.serve_from_deep_charts(requests, depth)
    results = [completed]
    while n_pending:
        depth = max(depth * DEPTH_GROWTH, CHEAP_OFFERS // n_pending)
        completed, pending, n_pending = search.serve_from_deep_charts(pending, depth)
        results.append(completed)
    return reduce(DataFrame.unionByName, results)


def precompute_shortlists(
    model: BaselineModel, scores: Mapping[str, Column]
) -> DataFrame:
    """Precompute first-pass candidate items for all user means, for reuse across requests."""
    low = model.scale.low
    width = (model.scale.high - model.scale.low) / MEAN_RANGES
    ranges = model.items.rows.sparkSession.range(-1, MEAN_RANGES + 1, numPartitions=1)
    bounds = ranges.select(
        col("id").alias("range"),
        explode(lit(list(scores))).alias("predictor"),
        model.scale.clamp(low + col("id") * width).alias("low_mean"),
        model.scale.clamp(low + (col("id") + 1) * width).alias("high_mean"),
    )
    return _Charts(model, _score_by_predictor(scores)).shortlists(bounds, FIRST_DEPTH)


def _score_by_predictor(scores: Mapping[str, Column]) -> Column:
    return coalesce(*(when(col("predictor") == name, scores[name]) for name in scores))


def _build_user_mean_lookup(requests: Lookup) -> Lookup:
    """Build a lookup of requested (mean, predictor) pairs. Integer means are common hot keys."""
    return Lookup.build(requests.rows.groupBy(*_CHART).count(), _CHART, "count")


@dataclass(frozen=True)
class _TopNSearch:
    """Top-n search. Each `serve_` method returns (results, pending requests, pending count)."""

    charts: "_Charts"
    rated: DataFrame
    n: int
    catalog: DataFrame | None

    def serve_from_first_charts(
        self, requests: Lookup, shortlists: DataFrame | None
    ) -> tuple[DataFrame, Lookup, int]:
        """Run the first pass, using a bitmask of rated positions to rank without sorting."""
        means = _build_user_mean_lookup(requests)
        if shortlists is None:
            shortlists = self.charts.shortlists(self.charts.ends(means), FIRST_DEPTH)
        rankings = materialize(self.charts.best(means, shortlists, FIRST_DEPTH))
        # Salting by item would replicate nearly all rows, as popular items are in every ranking.
        rankings_by_mean = means.with_rows(rankings).sized(
            means.totals["n_keys"] * FIRST_DEPTH
        )
        bit = expr("shiftleft(1L, position - 1)")
        rated_mask = col("taken")
        needs_more_items = (bit_count(rated_mask) > FIRST_DEPTH - self.n) & (
            self._n_items > FIRST_DEPTH
        )
        items = self.charts.model.items.with_rows(shortlists).sized(shortlists.count())
        rated_candidates = items.attach_to(self.rated, "left_semi")
        if requests.hot:
            # Deduplicate first, or all duplicates of a pair would join to the same ranking row.
            rated_candidates = rated_candidates.distinct()
        rated_with_means = requests.sized(means.totals["total_weight"]).attach_to(
            rated_candidates
        )
        masks, counts = materialize_with_metrics(
            rankings_by_mean.attach_to(rated_with_means, also_on=["item_id"])
            .groupBy(*requests.rows.columns)
            .agg(bit_or(bit).alias("taken")),
            n_masks=count("*"),
            n_waiting=count_if(needs_more_items),
        )
        with_masks = requests.rows.join(
            sized(masks.drop("user_mean"), counts["n_masks"]), _LIST, "left"
        )
        completed = (
            rankings_by_mean.attach_to(
                with_masks.fillna({"taken": 0}).where(~needs_more_items)
            )
            .withColumn(
                "rank", col("position") - bit_count(rated_mask.bitwiseAND(bit - 1))
            )
            .where((col("rank") <= self.n) & (rated_mask.bitwiseAND(bit) == 0))
            .select(*_COLUMNS)
        )
        if self.catalog is not None:
            # A few items fill nearly all lists, so the filtered catalog is small enough to broadcast.
            candidate_titles = materialize(
                self.catalog.join(shortlists, "item_id", "left_semi")
            )
            completed = with_titles(completed, candidate_titles)
        return (
            completed,
            requests.with_rows(masks.where(needs_more_items).drop("taken")),
            counts["n_waiting"],
        )

    def serve_from_deep_charts(
        self, requests: Lookup, depth: int
    ) -> tuple[DataFrame, Lookup, int]:
        """Run a deeper pass, joining each user to their full ranking.

        These users rated most of the previous ranking, which bounds the work.
        """
        means = _build_user_mean_lookup(requests)
        bounds = self.charts.ends(means)
        if depth >= self._n_items:
            all_scores = self.charts.scored(means, self.charts.lines(bounds))
            return (
                self._best_unrated(requests, means.with_rows(all_scores)),
                requests,
                0,
            )
        rankings = self.charts.best(means, self.charts.shortlists(bounds, depth), depth)
        top_n = materialize(self._best_unrated(requests, means.with_rows(rankings)))
        completed_keys = top_n.where(col("rank") == self.n).select(*_LIST)
        pending, counts = materialize_with_metrics(
            requests.rows.join(completed_keys, _LIST, "left_anti"), n=count("*")
        )
        return (
            top_n.join(completed_keys, _LIST, "left_semi"),
            requests.with_rows(pending),
            counts["n"],
        )

    def _best_unrated(self, requests: Lookup, rankings: Lookup) -> DataFrame:
        pending = requests.sized(rankings.totals["total_weight"])
        rated = pending.attach_to(self.rated, "left_semi").distinct()
        candidates = rankings.attach_to(requests.rows).join(
            rated, PAIR_KEY, "left_anti"
        )
        top_n = top_per_group(
            candidates, _LIST, order_by_score_desc("prediction"), self.n
        ).select(*_COLUMNS)
        return top_n if self.catalog is None else with_titles(top_n, self.catalog)

    @property
    def _n_items(self) -> int:
        return self.charts.model.items.totals["n_keys"]


@dataclass(frozen=True)
class _Charts:
    """Builds an item ranking for each predictor and user mean in a `means` lookup."""

    model: BaselineModel
    score: Column

    def best(self, means: Lookup, shortlists: DataFrame, depth: int) -> DataFrame:
        """Return the top `depth` items per user mean and predictor, numbered by `position`."""
        scored = self.scored(means, shortlists)
        rankings = top_per_group(
            scored, _CHART, order_by_score_desc("prediction"), depth
        )
        return rankings.withColumnRenamed("rank", "position")

    def scored(self, means: Lookup, shortlists: DataFrame) -> DataFrame:
        """For each user mean and predictor, score the items shortlisted for that mean's range."""
        num_partitions = choose_num_partitions(
            shortlists.sparkSession, means.totals["n_keys"] * FIRST_DEPTH
        )
        return (
            means.rows.select(*_CHART, self._range_of_mean())
            .repartition(num_partitions, "user_mean")
            .join(shortlists, _RANGE)
            .select(*_CHART, "item_id", self.score.alias("prediction"))
        )

    def ends(self, means: Lookup) -> DataFrame:
        """Return the minimum and maximum user mean for each range and predictor."""
        return means.rows.groupBy(self._range_of_mean(), "predictor").agg(
            F.min("user_mean").alias("low_mean"), F.max("user_mean").alias("high_mean")
        )

    def shortlists(self, bounds: DataFrame, depth: int) -> DataFrame:
        """For each range, return the items that can rank in the top `depth` for some mean in it."""
        endpoint_scores = self.lines(bounds)
        candidates = endpoint_scores.join(
            broadcast(_compute_score_thresholds(endpoint_scores, depth)), _RANGE, "left"
        ).where("low_bar IS NULL OR low_score >= low_bar OR high_score >= high_bar")
        # Items with equal endpoint scores tie for every mean, so only the lowest ids can rank.
        tie_keys = ["low_score", "high_score", *_RANGE]
        capped_candidates = top_per_group(candidates, tie_keys, ["item_id"], depth)
        shortlisted, counts = materialize_with_metrics(
            capped_candidates.drop("rank"), n=count("*")
        )
        if counts["n"] > LONG_SHORTLISTS * depth:
            shortlisted = materialize(_prune_dominated(shortlisted, depth))
        return shortlisted.select(*_RANGE, *self.model.items.rows.columns)

    def lines(self, bounds: DataFrame) -> DataFrame:
        """Score every item at the lower and upper bound of each range of means."""
        # At most MEAN_RANGES + 2 ranges per predictor keep this array and the threshold table small.
        ranges = bounds.agg(collect_list(struct(*bounds.columns))).scalar()
        items = self.model.items.rows
        endpoint_scores = items.withColumn("ranges", ranges).select(
            *items.columns, inline("ranges")
        )
        for endpoint in ("low", "high"):
            at_endpoint = endpoint_scores.withColumnRenamed(
                f"{endpoint}_mean", "user_mean"
            )
            endpoint_scores = at_endpoint.withColumn(
                f"{endpoint}_score", self.score
            ).drop("user_mean")
        return endpoint_scores

    def _range_of_mean(self) -> Column:
        """Bucket `user_mean` into ranges. Each scale endpoint gets its own, as many items tie there."""
        scale = self.model.scale
        normalized_mean = least(
            (col("user_mean") - scale.low) / (scale.high - scale.low), lit(1)
        )
        return (
            when(normalized_mean <= 0, -1)
            .otherwise(floor(normalized_mean * MEAN_RANGES))
            .alias("range")
        )


def _compute_score_thresholds(endpoint_scores: DataFrame, depth: int) -> DataFrame:
    """Compute endpoint score thresholds that `depth` items exceed, for ranges with enough items.

    Any `depth` items give valid thresholds. Using the top item of each hash bucket gives nearly the
    tightest ones without sorting all items.
    """
    total_score = col("low_score") + col("high_score")
    bucket = pmod(F.hash("item_id"), lit(4 * depth)).alias("heat")
    best_per_bucket = endpoint_scores.groupBy(*_RANGE, bucket).agg(
        F.max(total_score).alias("total"),
        max_by("low_score", total_score).alias("low_score"),
    )
    return (
        top_per_group(best_per_bucket, _RANGE, [desc("total"), "heat"], depth)
        .groupBy(*_RANGE)
        .agg(
            F.max("rank").alias("n_leaders"),
            (F.min("low_score") - 2 * EPSILON).alias("low_bar"),
            (F.min(col("total") - col("low_score")) - 2 * EPSILON).alias("high_bar"),
        )
        .where(col("n_leaders") == depth)
    )


def _prune_dominated(candidates: DataFrame, depth: int) -> DataFrame:
    """Drop most of the `candidates` that `depth` other items clearly outscore at both endpoints.

    Deviation carries less weight toward the top of the scale, so most items pass a single `high_bar`
    threshold by being slightly more popular than the items that set it. This buckets items by their
    margin over that threshold and derives extra thresholds from the top items of each bucket.
    """
    low_score = col("low_score")
    high_score = col("high_score")
    # Four buckets per doubling gives at most about 130, which bounds the array size per range.
    bucket = floor(4 * log2(greatest(high_score - col("high_bar"), lit(EPSILON))))
    bucket_keys = [*_RANGE, "step"]
    thresholds = array(F.min(low_score) - 2 * EPSILON, F.min(high_score) - 2 * EPSILON)
    thresholds_by_range = (
        top_per_group(
            candidates.withColumn("step", bucket),
            bucket_keys,
            [low_score.desc(), "item_id"],
            depth,
        )
        .groupBy(*bucket_keys)
        .agg(F.max("rank").alias("n_best"), thresholds.alias("bars"))
        .where(col("n_best") == depth)
        .groupBy(*_RANGE)
        .agg(collect_list("bars").alias("stairs"))
    )
    is_dominated = exists(
        "stairs",
        lambda threshold: (low_score < threshold[0]) & (high_score < threshold[1]),
    )
    with_thresholds = candidates.join(broadcast(thresholds_by_range), _RANGE, "left")
    return with_thresholds.where(isnull("stairs") | ~is_dominated).drop("stairs")
