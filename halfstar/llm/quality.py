"""Quality filtering with two heuristic rules and a hashed n-gram log-likelihood ratio.

Word unigrams and bigrams are hashed into buckets. One multinomial over the buckets is fitted on
trusted documents and another on the whole corpus. A text's score is the mean log-likelihood ratio
of its n-grams (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).
The composition of the corpus shifts all scores, so the threshold is set relative to the median
score of the trusted texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    median,
    sha2,
    struct,
    xxhash64,
)

from halfstar.llm.corpus import update_doc_columns
from halfstar.llm.tasks import map_binary, encode_utf8
from halfstar.llm.words import window_coverage_mask, hash_windows, hash_words
from halfstar.sources.scratch import materialize_with_metrics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"
# How far below the median trusted score a text may fall and still be kept.
SCORE_MARGIN = 0.12
# Maximum number of ids or hashes to broadcast (about 40 MB). Above this, the texts are shuffled.
MAX_BROADCAST_IDS = 500_000

_MEASURES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "score": "double",
}
# Whitespace and UTF-8 continuation bytes.
_NO_WORD_CHARACTER = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log-likelihood ratios of trusted text against the whole corpus.

    `trusted_median` is the median score of the distinct trusted texts under those ratios.
    """

    log_ratios: np.ndarray
    trusted_median: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: DataFrame,
        n_buckets: int = 1 << 18,
        prior: float = 20.0,
    ) -> "QualityModel":
        """Fit the model on n-gram counts from all `docs` and those with a `doc_id` in `trusted`.

        `prior` is a pseudocount added to each bucket's trusted count and to its expected count
        under the corpus distribution, so sparse buckets have a ratio near 1. Texts are deduplicated
        and count as trusted if any duplicate is, so duplicates do not affect scores. Duplicate and
        null trusted ids are ignored. If there is no trusted text, all ratios are 1.
        """

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            untrusted, target = counts = np.zeros((2, n_buckets), np.int64)
            for batch in batches:
                for text, is_trusted in zip(
                    batch["text"], batch["is_trusted"].to_pylist()
                ):
                    buckets = _hash_ngrams_to_buckets(
                        hash_words(text.as_py()), n_buckets
                    )
                    np.add.at(target if is_trusted else untrusted, buckets, 1)
            used = np.flatnonzero(raw := counts.sum(axis=0))
            yield pa.record_batch(
                {"bucket": used, "raw": raw[used], "target": target[used]}
            )

        flagged = _flag_trusted(docs, trusted)
        totals = (
            _deduplicate_texts(flagged)
            .mapInArrow(count_ngrams, "bucket bigint, raw bigint, target bigint")
            .groupBy("bucket")
            .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
            .toArrow()
        )
        raw, target = (
            np.bincount(totals["bucket"].to_numpy(), totals[name].to_numpy(), n_buckets)
            for name in ("raw", "target")
        )
        if not target.any():
            return cls(np.zeros(n_buckets), 0.0)
        raw_probs = raw / raw.sum()
        ratios = (target + prior) / (raw_probs * target.sum() + prior)
        log_ratios = np.log(ratios / (ratios @ raw_probs))
        return cls(log_ratios, _median_score(flagged.where("is_trusted"), log_ratios))

    def judge(self, docs: DataFrame, min_score: float | None = None) -> DataFrame:
        """Add quality metrics, `score`, `base_failed` and `kept`, computed on each full text.

        The metrics are `n_words`; `word_chars` (code points in words); `n_symbols`; `n_dup_lines`
        (non-blank lines that duplicate an earlier line); and `n_repeat_words` (words covered by a
        trigram that repeats within the text). A text fails the base rules if it has fewer than 50
        words or more than half of them are in repeated trigrams. Otherwise it is kept if its score
        is at least `min_score`, which defaults to `trusted_median` minus `SCORE_MARGIN`.

        Every row is scored independently and returned, regardless of length or id. Null or empty
        text has no words and scores 0. Other columns pass through unless an output column has the
        same name. Empty input returns an empty result.
        """
        if min_score is None:
            min_score = self.trusted_median - SCORE_MARGIN
        log_ratios_bc = docs.sparkSession.sparkContext.broadcast(self.log_ratios)
        metrics_col = map_binary(
            lambda texts: [
                _compute_text_metrics(text, log_ratios_bc.value) for text in texts
            ],
            encode_utf8("text"),
            ", ".join(f"{name} {sql_type}" for name, sql_type in _MEASURES.items()),
        )
        scored = docs.select(struct("*").alias("doc"), metrics_col.alias("measures"))
        metrics = {name: col("measures")[name] for name in _MEASURES}
        is_repetitive = (
            100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
        )
        base_failed = (metrics["n_words"] < MIN_WORDS) | is_repetitive
        is_kept = ~base_failed & (metrics["score"] >= min_score)
        return update_doc_columns(
            scored, **metrics, base_failed=base_failed, kept=is_kept
        )


def _flag_trusted(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return each document's binary `text` with an `is_trusted` flag."""
    ids, metrics = materialize_with_metrics(
        trusted.select("doc_id").distinct(), n_ids=count("*")
    )
    join_hint = "broadcast" if metrics["n_ids"] <= MAX_BROADCAST_IDS else "shuffle_hash"
    trusted_flags = ids.withColumn("is_trusted", lit(True)).hint(join_hint)
    flagged = docs.select("doc_id", "text").join(trusted_flags, "doc_id", "left")
    return flagged.select(encode_utf8("text").alias("text"), "is_trusted")


def _deduplicate_texts(flagged: DataFrame) -> DataFrame:
    """Deduplicate by text, shuffling only the duplicates if their hashes can be broadcast."""

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy("text").agg(F.max("is_trusted").alias("is_trusted"))

    hashed = flagged.withColumn("hash", xxhash64("text"))
    dup_hashes = hashed.groupBy("hash").count().where(col("count") > 1).select("hash")
    dup_hashes, metrics = materialize_with_metrics(dup_hashes, n_hashes=count("*"))
    if metrics["n_hashes"] > MAX_BROADCAST_IDS:
        return deduplicate(flagged)
    unique, dups = (
        hashed.join(broadcast(dup_hashes), "hash", how) for how in ("anti", "semi")
    )
    return unique.drop("hash").unionByName(deduplicate(dups))


def _median_score(texts: DataFrame, log_ratios: np.ndarray) -> float:
    """Return the median score of the distinct texts. Rounding bounds the score cardinality."""
    log_ratios_bc = texts.sparkSession.sparkContext.broadcast(log_ratios)
    score = map_binary(
        lambda batch: [_score(hash_words(text), log_ratios_bc.value) for text in batch],
        col("text"),
        "double",
    )
    scores = texts.select(
        sha2("text", 256), F.round(score, 4).alias("score")
    ).distinct()
    return scores.agg(median("score")).first()[0]


def _score(words: np.ndarray, log_ratios: np.ndarray) -> float:
    return (
        log_ratios[_hash_ngrams_to_buckets(words, len(log_ratios))].mean()
        if len(words)
        else 0.0
    )


def _hash_ngrams_to_buckets(words: np.ndarray, n_buckets: int) -> np.ndarray:
    return (
        np.concatenate([words, hash_windows(words, 2)]) % np.uint64(n_buckets)
    ).astype(np.intp)


def _compute_text_metrics(text: bytes, log_ratios: np.ndarray) -> tuple:
    words = hash_words(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _NO_WORD_CHARACTER)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeat_words(words),
        _score(words, log_ratios),
    )


def _count_repeat_words(words: np.ndarray) -> int:
    windows = hash_windows(words, REPEAT_WINDOW)
    order = windows.argsort()
    dup_indices = np.flatnonzero(windows[order[:-1]] == windows[order[1:]])
    starts = np.concatenate([order[dup_indices], order[dup_indices + 1]])
    return int(window_coverage_mask(starts, REPEAT_WINDOW, len(words)).sum())
