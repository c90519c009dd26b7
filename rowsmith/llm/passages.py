"""Removing passages that occur earlier in the corpus, word for word.

A passage repeats if a window of consecutive words starts somewhere earlier, too.
Comparing all windows would move many times the corpus, so windows are narrowed
down in steps that lose none of them:

1. Documents with the same words as an earlier one are repeats as a whole.
2. Every window is filed under its anchor, the smallest hash among the half
   windows inside it. Equal windows have equal anchors, and neighbouring windows
   mostly share theirs, so there are few anchors. Those that occur once are done.
3. The windows of the remaining anchors are compared by a 128-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.stored import small_side, stored
from rowsmith.llm.text_arrays import Words, mix, split_words, text_slices, window_hashes, windows_inside

WINDOW = 20
PLACE_BITS = 40
SEED = 7
SPAN_BITS = 20  # of a span's number, for how many windows it has


def _tag(text: Column) -> Column:
    """A short hash of the text, above the bits of a word's place: tells apart rows that share an id."""
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), PLACE_BITS), PLACE_BITS)


def _whole_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words and two hashes of the word sequence of each text."""
    for batch in text_slices(batches, "text"):
        words = split_words(batch.column("text"))
        place = (np.arange(len(words.codes)) - words.starts[words.owner]).astype(np.uint64)
        sums = []
        for seed in (0, SEED):
            running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.hashes(seed) + mix(place + np.uint64(1))))])
            sums.append(pa.array((running[words.starts[1:]] - running[words.starts[:-1]]).view(np.int64)))
        yield pa.record_batch([batch.column("id"), batch.column("tag"), pa.array(words.counts), *sums], names=["id", "tag", "n", "low", "high"])


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of windows with a common anchor: first window, number of windows, anchor."""
    half = window // 2
    hashes = window_hashes(words.hashes(), half)
    n = max(0, len(words.owner) - window + 1)
    least, place = hashes[:n].copy(), np.arange(n)
    for k in range(1, window - half + 1):
        lower = hashes[k : k + n] < least
        least[lower], place[lower] = hashes[k : k + n][lower], np.flatnonzero(lower) + k
    inside = np.flatnonzero(windows_inside(words, window))
    new = np.ones(len(inside), bool)
    new[1:] = (place[inside[1:]] != place[inside[:-1]]) | (words.owner[inside[1:]] != words.owner[inside[:-1]])
    first = np.flatnonzero(new)
    return inside[first], np.diff(np.append(first, len(inside))), least[inside[first]]


def _spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``first[i]`` and the numbers after it, ``counts[i]`` in all, for each i."""
    return np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def _file_anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        words = split_words(batch.column("text"))
        first, counts, anchor = _anchors(words, window)
        owner = words.owner[first]
        at = batch.column("tag").to_numpy(zero_copy_only=False)[owner] | (first - words.starts[owner])
        ids = batch.column("id").take(pa.array(owner))
        spans = pa.StructArray.from_arrays([ids, pa.array(at), pa.array(counts.astype(np.int32))], ["id", "at", "n"])
        yield pa.record_batch([pa.array(anchor.view(np.int64)), spans], names=["anchor", "span"])


def _file_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Hashes of the windows in the ``spans`` of each text: the first window's place and, in the lowest bits, their number."""
    for batch in text_slices(batches, "text"):
        words = split_words(batch.column("text"))
        spans = batch.column("spans")
        owner, flat = pc.list_parent_indices(spans).to_numpy(zero_copy_only=False), spans.flatten().to_numpy(zero_copy_only=False)
        start, counts = flat >> SPAN_BITS, flat & ((1 << SPAN_BITS) - 1)
        at = _spread(words.starts[owner] + start, counts)
        low, high = (window_hashes(words.hashes(seed), window)[at].view(np.int64) for seed in (0, SEED))
        owner = np.repeat(owner, counts)
        place = batch.column("tag").to_numpy(zero_copy_only=False)[owner] | (at - words.starts[owner])
        yield pa.record_batch([batch.column("id").take(pa.array(owner)), pa.array(place), pa.array(low), pa.array(high)], names=["id", "at", "low", "high"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words left when those from each of ``starts`` to before the same of ``ends`` go, or all in a ``copy``."""
    for batch in text_slices(batches, "text"):
        words = split_words(batch.column("text"))
        starts, ends = batch.column("starts"), batch.column("ends")
        first = words.starts[pc.list_parent_indices(starts).to_numpy(zero_copy_only=False)]
        opened, closed = (np.bincount(first + c.flatten().to_numpy(zero_copy_only=False), minlength=len(words.codes) + 1) for c in (starts, ends))
        change = opened - closed
        copy = batch.column("copy").to_numpy(zero_copy_only=False).astype(bool)
        kept = (np.cumsum(change)[: len(words.codes)] == 0) & ~copy[words.owner]
        left = np.bincount(words.owner[kept], minlength=len(batch))
        flat = words.distinct.take(pa.array(words.codes[kept]))
        ends = np.concatenate([[0], np.cumsum(left)])
        text = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends), flat), pa.scalar(" ", flat.type)).cast(pa.string())
        yield pa.record_batch([batch.column("row"), pa.array(words.counts), pa.array(words.counts - left), text], names=["row", "n_words", "n_removed", "kept"])


def _ranges(starts: Column, window: int) -> tuple[Column, Column]:
    """Starts and ends of the stretches of words that windows at the sorted ``starts`` cover."""
    first = F.filter(starts, lambda at, i: (i == 0) | (at > F.get(starts, i - 1) + window))
    last = F.filter(starts, lambda at, i: (i == F.size(starts) - 1) | (at + window < F.get(starts, i + 1)))
    return first, F.transform(last, lambda at: at + window)


def _with_text(texts: DataFrame, marks: DataFrame, how: str = "inner") -> DataFrame:
    """``texts`` joined with a stored table of ``id``, ``tag`` and marks; few marks are sent to the texts."""
    right = small_side(marks.withColumnsRenamed({"id": "mark_id", "tag": "mark_tag"}))
    same = texts["id"].eqNullSafe(F.col("mark_id")) & (texts["tag"] == F.col("mark_tag"))
    return texts.join(right, same, how)


def cut_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of every document outside passages that occur earlier.

    Words are runs of characters other than space and U+0009 to U+000D. A word
    goes if it lies in a window of ``window`` words (2 at least) whose words also
    start earlier: in a document of smaller ``doc_id``, or earlier in the same
    one. Windows are judged on the texts as given. Null ids come first; null
    texts have no words. Rows that share an id are ordered by a hash of their
    texts; rows equal in both are one document, treated alike.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left,
    joined by one blank. Other columns are not read.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("id"), _tag(docs["text"]).alias("tag"), docs["text"].alias("text"), docs["doc_id"].alias("row"))
    bare = texts.select("id", "tag", "text")
    whole = stored(bare.mapInArrow(_whole_hashes, "id long, tag long, n long, low long, high long").where(F.col("n") >= window))
    first = whole.groupBy("low", "high").agg(F.min(F.struct("id", "tag")).alias("first"))
    copies = stored(whole.join(first, ["low", "high"]).where(F.struct("id", "tag") > F.col("first")).select("id", "tag").distinct())
    fresh = _with_text(bare, copies, "left_anti")

    # Dealt by key with all columns: counting and joining then read the same shuffled rows.
    anchors = fresh.mapInArrow(lambda b: _file_anchors(b, window), "anchor long, span struct<id:long,at:long,n:int>").repartition("anchor")
    repeated = anchors.groupBy("anchor").agg(F.count("span").alias("times")).where("times > 1").select("anchor")
    place = F.col("at").bitwiseAND((1 << PLACE_BITS) - 1)
    spans = (
        anchors.join(repeated, "anchor")
        .select("span.id", "span.at", "span.n")
        .groupBy("id", (F.col("at") - place).alias("tag"))
        .agg(F.collect_set(F.shiftleft(place, SPAN_BITS) + F.col("n")).alias("spans"))
    )
    windows = _with_text(fresh, stored(spans)).select("id", "tag", "text", "spans")
    windows = stored(windows.mapInArrow(lambda b: _file_windows(b, window), "id long, at long, low long, high long")).repartition("low", "high")
    first = windows.groupBy("low", "high").agg(F.min(F.struct("id", "at")).alias("first"), F.max(F.struct("id", "at")).alias("last"))
    later = windows.join(first.where("first < last").drop("last"), ["low", "high"]).where(F.struct("id", "at") > F.col("first"))
    starts = later.groupBy("id", (F.col("at") - place).alias("tag")).agg(F.sort_array(F.collect_set(place)).alias("at"))
    first, end = _ranges(F.col("at"), window)
    none = F.array().cast("array<long>")
    marks = stored(starts.select("id", "tag", first.alias("starts"), end.alias("ends"), F.lit(False).alias("copy")).union(copies.select("id", "tag", none, none, F.lit(True))))
    places = [F.coalesce(c, none).alias(c) for c in ("starts", "ends")]
    marked = _with_text(texts, marks, "left").select("row", "text", *places, F.coalesce("copy", F.lit(False)).alias("copy"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    cut = marked.mapInArrow(_cut, f"row {kind}, n_words long, n_removed long, kept string")
    return cut.withColumnRenamed("row", "doc_id")


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document, words in earlier passages, and a digest of the words left."""
    cut = cut_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
