"""Utilities for splitting UTF-8 text into words and hashing words and n-grams."""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import xxhash

# Split long texts this many bytes at a time to avoid holding all their words in memory.
BYTES_PER_BATCH = 1 << 19

_WHITE_SPACE = re.compile(rb"\s")
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_word_batches(text: bytes) -> Iterator[list[bytes]]:
    """Yield the words of `text` in order, in batches of bounded size."""
    start = 0
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + BYTES_PER_BATCH)
        end = separator.end() if separator else len(text)
        yield text[start:end].split()
        start = end


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of each word in `text`."""
    byte_values = np.frombuffer(text, np.uint8)
    return run_bounds(
        (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
    )


def run_bounds(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values in `mask`."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def window_coverage_mask(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Return a mask of size `length` marking positions in a window of `width` at any of `starts`."""
    start_counts = np.bincount(np.maximum(starts, 0), minlength=length)[:length]
    end_counts = np.bincount(starts + width, minlength=length)[:length]
    return np.cumsum(start_counts - end_counts) > 0


def hash_words(text: bytes) -> np.ndarray:
    """Compute a 64-bit hash of each word in `text`."""
    words = chain.from_iterable(iter_word_batches(text))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` word hashes by repeated doubling."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        mixed = hashes[:-shift] * _ODD_MULTIPLIER
        mixed ^= mixed >> 29
        mixed += hashes[shift:]
        mixed *= _ODD_MULTIPLIER
        mixed ^= mixed >> 32
        hashes = mixed
        current_width = current_width + shift
    return hashes
