"""Words and word windows of a batch of texts as flat numpy arrays.

Spark hands a task its rows as Arrow batches. These helpers split a whole batch
at once in Arrow's compute functions and hash each distinct word once, so that
per-word work stays out of Python loops.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text worked on at once: bounds a task's memory whatever batches hold.
SLICE_BYTES = 8_000_000
# The same for work that needs many numbers for each word.
SMALL_SLICE_BYTES = 2_000_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Words of many texts, one after the other.

    ``counts[t]`` words belong to text ``t``; word ``i`` is
    ``distinct[codes[i]]`` and lies in text ``owner[i]``.
    """

    counts: np.ndarray
    owner: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @property
    def starts(self) -> np.ndarray:
        """Index of each text's first word, and the total at the end."""
        return np.concatenate([[0], np.cumsum(self.counts)])

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of every word."""
        return hash_strings(self.distinct, seed)[self.codes]


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """64-bit hash of each string's UTF-8 bytes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(v, seed) for v in values), np.uint64, len(values))


def split_words(texts: pa.Array) -> Words:
    """Words of each text: runs of characters other than space and U+0009 to U+000D."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    flat, owner = lists.flatten(), pc.list_parent_indices(lists)
    full = pc.greater(pc.binary_length(flat), 0)
    flat, owner = flat.filter(full), owner.filter(full)
    encoded = flat.dictionary_encode()
    owner = owner.to_numpy(zero_copy_only=False)
    return Words(
        np.bincount(owner, minlength=len(texts)).astype(np.int64),
        owner,
        encoded.indices.to_numpy(zero_copy_only=False),
        encoded.dictionary,
    )


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes, texts not regarded."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _MULTIPLIER
        out += hashes[k : k + n]
    return mix(out)


def windows_inside(words: Words, size: int) -> np.ndarray:
    """Whether the ``size`` words from each word on lie in one text."""
    n = len(words.owner) - size + 1
    return words.owner[:n] == words.owner[size - 1 :] if n > 0 else np.zeros(0, bool)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_slices(batches: Iterable[pa.RecordBatch], *columns: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut so that each holds about ``size`` bytes of text in ``columns``, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = sum(pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
        part = np.cumsum(sizes) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
        for lo, hi in zip(edges, edges[1:], strict=False):
            yield batch.slice(lo, hi - lo)
