"""Difference-cover anchors: a sparse sample of word n-grams that covers every long match.

A difference cover modulo a period is a set of residues whose differences yield every residue. For
any two positions, there is a common shift of less than one period that puts both in the cover. Two
identical windows therefore share an anchor: the `window - period + 1` words starting at such a
position. Only about 1 / sqrt(period) of all positions are anchors.

An anchor's context spans all windows that contain it: `period - 1` extra words on each side.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from halfstar.llm.words import window_coverage_mask, hash_windows

# Perfect difference sets, which are the minimal covers for their periods.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# Sentinel context hash for an anchor seen in multiple distinct contexts.
_MIXED = np.uint64(0)


@dataclass(frozen=True)
class Cover:
    """A difference cover that determines anchor positions for a given window length."""

    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> "Cover":
        """Return the sparsest cover whose anchors stay selective (over a third of the window)."""
        if window < 1:
            raise ValueError("a window has at least one word")
        return cls(
            window,
            max(
                period
                for period in DIFFERENCE_COVERS
                if period <= max(1, 2 * window // 3)
            ),
        )

    @property
    def anchor_words(self) -> int:
        """The anchor length in words."""
        return self.window - self.period + 1

    def anchors(self, n_words: int) -> np.ndarray:
        """Return the anchor positions for a text of `n_words`; empty if shorter than a window."""
        stop = n_words - self.anchor_words + 1 if n_words >= self.window else 0
        positions = np.add.outer(
            np.arange(0, stop, self.period), DIFFERENCE_COVERS[self.period]
        ).ravel()
        return positions[positions < stop]

    def extended(self, anchors: np.ndarray, n_words: int) -> np.ndarray:
        """Return a mask of the windows in a text of `n_words` that contain any of `anchors`."""
        return window_coverage_mask(
            anchors - self.period + 1, self.period, n_words - self.window + 1
        )

    def hashed(
        self, word_hashes: list[np.ndarray], anchors: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute anchor and context hashes from each text's word hashes and anchor positions.

        Contexts are zero-padded at text boundaries, so equal contexts contain the same windows.
        """
        radius = self.period - 1
        padding = np.zeros(radius, np.uint64)
        padded = np.concatenate(
            [padding, *(part for doc in word_hashes for part in (doc, padding))]
        )
        starts = np.cumsum([radius, *(len(doc) + radius for doc in word_hashes)])
        offsets = np.concatenate(
            [start + positions for start, positions in zip(starts, anchors)]
        )
        ngrams = hash_windows(padded, self.anchor_words)
        shifts = [*range(-radius, radius, self.anchor_words), radius]
        return (
            ngrams[offsets],
            hash_windows(ngrams[np.add.outer(shifts, offsets)], len(shifts))[0],
        )


class AnchorCombiner:
    """Map-side combiner that compares anchors within a task to reduce cross-task comparisons.

    A duplicate anchor stays cached for as long as it appears in every subsequent batch.
    """

    def __init__(self) -> None:
        self._hashes = self._contexts = np.empty(0, np.uint64)

    def combine(self, hashes: np.ndarray, contexts: np.ndarray) -> pa.RecordBatch:
        """Return one row per anchor occurrence in a batch, with its task-local match status.

        `is_settled` is true if another occurrence has the same context. If an anchor has multiple
        contexts, `is_open` is true for one occurrence of each. `hash` is set on only one row per
        anchor, or on none if an earlier batch emitted the same result. That row also has a
        `context` if the task has seen only one for the anchor.
        """
        order = np.lexsort((contexts, hashes))
        hashes, contexts = hashes[order], contexts[order]
        is_new_anchor = _flag_run_starts(hashes)
        is_new_context = is_new_anchor | _flag_run_starts(contexts)
        anchor_ids = is_new_anchor.cumsum() - 1
        context_ids = is_new_context.cumsum() - 1
        merged_contexts, is_cached = self._recall(
            hashes[is_new_anchor],
            np.where(
                np.bincount(anchor_ids[is_new_context]) > 1,
                _MIXED,
                contexts[is_new_anchor],
            ),
            np.bincount(anchor_ids) > 1,
        )
        is_mixed = merged_contexts[anchor_ids] == _MIXED
        is_cached = is_cached[anchor_ids]
        is_redundant = is_cached | ~is_new_anchor
        columns = {
            "hash": pa.array(hashes.view(np.int64), mask=is_redundant),
            "context": pa.array(contexts.view(np.int64), mask=is_redundant | is_mixed),
            "is_settled": (np.bincount(context_ids)[context_ids] > 1)
            | (is_cached & ~is_mixed),
            "is_open": is_new_context & is_mixed,
        }
        return pa.record_batch(columns).take(order.argsort())

    def _recall(
        self, hashes: np.ndarray, contexts: np.ndarray, is_duplicate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update the cache. Return each anchor's merged context and whether it was cached."""
        _, batch_idx, cache_idx = np.intersect1d(
            hashes, self._hashes, assume_unique=True, return_indices=True
        )
        contexts[batch_idx[contexts[batch_idx] != self._contexts[cache_idx]]] = _MIXED
        is_cached = np.zeros(len(hashes), bool)
        is_cached[batch_idx] = contexts[batch_idx] == self._contexts[cache_idx]
        retained_idx = np.union1d(np.flatnonzero(is_duplicate), batch_idx)
        self._hashes, self._contexts = hashes[retained_idx], contexts[retained_idx]
        return contexts, is_cached


def _flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Flag the first value and every value that differs from the previous one."""
    flags = np.ones(len(values), bool)
    flags[1:] = values[1:] != values[:-1]
    return flags
