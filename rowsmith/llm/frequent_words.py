"""Words and word runs that are frequent in a whole corpus, and their counts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.text_arrays import SLICE_BYTES, hash_strings, split_words, text_slices

# An item counts as frequent from this share of half the characters on. Texts have
# at most half as many words as characters, so there are at most 1 / SHARE
# frequent items, however large the corpus.
SHARE = 2e-6
# The same for single words: far fewer of them are distinct than of word runs.
WORD_SHARE = SHARE / 10

Frequent = tuple[np.ndarray, np.ndarray]


def frequent_items(docs: DataFrame, text_col: str, items_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], size: int = SLICE_BYTES, share: float = SHARE) -> Frequent:
    """Hashes of the frequent items in rising order, and their counts over all texts.

    ``items_of`` gives the distinct item hashes of a batch of texts with their
    counts. A task reports the items that are frequent in a slice of its texts,
    about ``size`` bytes:
    an item frequent overall is frequent in some slice. A count can fall short by
    the slices where the item is rare, less than the share in all.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", size=size):
            hashes, counts = items_of(batch.column("text"))
            often = counts >= max(2, share * counts.sum())
            yield pa.record_batch([pa.array(hashes[often].view(np.int64)), pa.array(counts[often])], names=["item", "n"])

    rows = docs.select(docs[text_col].alias("text")).mapInArrow(count, "item long, n long")
    total = docs.agg(F.sum(F.length(docs[text_col]))).first()[0] or 0
    found = rows.groupBy("item").agg(F.sum("n").alias("n")).where(F.col("n") >= max(2, share * total / 2)).toPandas()
    hashes = found["item"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], found["n"].to_numpy(np.int64)[order]


def frequent_words(docs: DataFrame, text_col: str = "text") -> Frequent:
    """The frequent words of all texts."""

    def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        return hash_strings(words.distinct), np.bincount(words.codes, minlength=len(words.distinct)).astype(np.int64)

    return frequent_items(docs, text_col, words_of, share=WORD_SHARE)


def counts_of(hashes: np.ndarray, frequent: Frequent) -> np.ndarray:
    """Count of each item hash, 0 where it is not frequent."""
    known, counts = frequent
    if not len(known):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, counts[at], 0)
