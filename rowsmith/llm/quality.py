"""Quality of documents from a conditional random field over their lines.

Every line with words gets simple measures (share of capitals, symbols, repeated
words, length) and those of the lines before and after it. A linear-chain field
with two labels, bad and good, scores the whole sequence; the chance that a line
is good comes from its forward and backward sums. A document's score is the mean
of these chances weighted by line length.

Labels exist for documents only, so in training each line carries the label of
its document. The field is fitted on the driver with a bounded sample; the work
on the corpus runs in tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.stored import stored
from rowsmith.llm.text_arrays import SMALL_SLICE_BYTES, split_words, text_slices

# Labelled documents used for fitting, and their lines in all.
TRAINING_DOCS = 3000
TRAINING_LINES = 64 * TRAINING_DOCS
# Lines of a training document that follow each other in one chain.
CHAIN = 64
STEPS, RATE, DECAY = 200, 0.1, 1e-3
KEEP_FROM = 0.3

MEASURES = 6
UPPER = np.zeros(256, np.uint8)
UPPER[ord("A") : ord("Z") + 1] = 1
SYMBOL = np.zeros(256, np.uint8)
SYMBOL[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,"]] = 1


@dataclass
class Lines:
    """Lines with words of many texts: ``counts[t]`` lines of text ``t`` follow each other."""

    counts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.counts) - self.counts


@dataclass
class LineField:
    """Weights of the field: of features for the label good, of label pairs, and of the first label."""

    emit: np.ndarray
    pairs: np.ndarray
    first: np.ndarray


def measure_lines(texts: pa.Array) -> Lines:
    """Lines of each text that have words, with their own and their neighbours' measures."""
    lists = pc.split_pattern(texts.cast(pa.large_string()), "\n")
    lines, owner = lists.flatten(), pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    words = split_words(lines)
    kept = np.flatnonzero(words.counts)
    owner = owner[kept]
    offsets = np.frombuffer(lines.buffers()[1], np.int64, len(lines) + 1, lines.offset * 8) if len(lines) else np.zeros(1, np.int64)
    data = np.frombuffer(lines.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    low, high = offsets[:-1][kept] - offsets[0], offsets[1:][kept] - offsets[0]

    def total(table: np.ndarray) -> np.ndarray:
        # Up to the next line with words: the bytes between are blanks, which no table counts.
        return np.add.reduceat(table[data], low, dtype=np.int64)

    length, n_words = (high - low).astype(float), words.counts[kept].astype(float)
    different = np.unique(words.owner.astype(np.int64) * max(1, len(words.distinct)) + words.codes) // max(1, len(words.distinct))
    same = words.owner[1:][(words.codes[1:] == words.codes[:-1]) & (words.owner[1:] == words.owner[:-1])]
    own = np.stack(
        [
            np.minimum(1, 4 * total(UPPER) / length),
            np.minimum(1, 4 * total(SYMBOL) / length),
            np.bincount(different, minlength=len(lines))[kept] / n_words,
            np.bincount(same, minlength=len(lines))[kept] / n_words,
            np.log1p(length) / 8,
            np.minimum(2, length / n_words / 10),
        ],
        axis=1,
    ) if len(kept) else np.zeros((0, MEASURES))
    before, after = np.zeros_like(own), np.zeros_like(own)
    joined = owner[1:] == owner[:-1]
    before[1:][joined], after[:-1][joined] = own[:-1][joined], own[1:][joined]
    features = np.concatenate([np.ones((len(own), 1)), own, before, after], axis=1)
    return Lines(np.bincount(owner, minlength=len(texts)), length, features)


def forward_backward(field: LineField, lines: Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log sums over the labels before and after each line, and each line's label scores.

    All texts advance together, one line at a time.
    """
    score = np.stack([np.zeros(len(lines.features)), lines.features @ field.emit], axis=1)
    before, after = np.zeros_like(score), np.zeros_like(score)
    order = np.argsort(-lines.counts, kind="stable")
    starts, counts = lines.starts[order], lines.counts[order]
    longest = int(counts[0]) if len(counts) else 0
    active = np.searchsorted(-counts, -np.arange(longest), side="left")  # texts with more than t lines
    if longest:
        at = starts[: active[0]]
        before[at] = field.first + score[at]
    for t in range(1, longest):
        at = starts[: active[t]] + t
        last = before[at - 1]
        before[at] = score[at] + np.logaddexp(last[:, :1] + field.pairs[0], last[:, 1:] + field.pairs[1])
    for t in range(longest - 1, 0, -1):
        at = starts[: active[t]] + t
        following = score[at] + after[at]
        after[at - 1] = np.logaddexp(following[:, :1] + field.pairs[:, 0], following[:, 1:] + field.pairs[:, 1])
    return before, after, score


def good_chance(field: LineField, lines: Lines) -> np.ndarray:
    """Chance that each line is good, given all lines of its text."""
    before, after, _ = forward_backward(field, lines)
    both = before + after
    return 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -700, 700)))


def fit_field(lines: Lines, good: np.ndarray) -> LineField:
    """Raise the likelihood of the texts' labels by gradient steps with adaptive rates."""
    labels = np.repeat(good.astype(float), lines.counts)
    linked = np.ones(len(labels), bool)
    linked[lines.starts[lines.counts > 0]] = False
    linked = np.flatnonzero(linked)
    heads = lines.starts[lines.counts > 0]
    width = lines.features.shape[1]
    weights, mean, spread = np.zeros(width + 6), np.zeros(width + 6), np.zeros(width + 6)
    unpack = lambda w: LineField(w[:width], w[width : width + 4].reshape(2, 2), w[width + 4 :])
    onehot = np.stack([1 - labels, labels], axis=1)
    for step in range(1, STEPS + 1):
        field = unpack(weights)
        before, after, score = forward_backward(field, lines)
        both = before + after
        total = np.logaddexp(both[:, 0], both[:, 1])
        chance = np.exp(both - total[:, None])
        pair = np.exp(
            before[linked - 1][:, :, None] + field.pairs + (score + after)[linked][:, None, :] - total[linked][:, None, None]
        )
        seen = onehot[linked - 1][:, :, None] * onehot[linked][:, None, :]
        slope = np.concatenate(
            [lines.features.T @ (labels - chance[:, 1]), (seen - pair).sum(0).ravel(), (onehot - chance)[heads].sum(0)]
        ) / max(1, len(heads)) - DECAY * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights = weights + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return unpack(weights)


def even_share(sizes: list[int], total: int) -> int:
    """The most that each can have of its size so that all have at most ``total``."""
    for left, size in zip(range(len(sizes), 0, -1), sorted(sizes), strict=True):
        if size * left > total:
            return total // left
        total -= size
    return max(sizes, default=0)


def train_quality(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fit the field on up to ``TRAINING_DOCS`` labelled documents with up to ``TRAINING_LINES`` lines in all.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). The sample is
    picked by a hash of the id. If it has too many lines, the longest documents
    give only their first ones. Labels that are null or name no document are
    passed over; without any usable label every line is as likely good as bad.
    """
    known = labels.where("doc_id is not null and quality is not null").select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("quality"))
    texts = docs.select(docs["doc_id"].alias("id"), docs["text"].alias("text")).where("text is not null")
    sizes = texts.select("id", F.size(F.split("text", "\n")).alias("lines")).join(known, "id")
    sizes = sizes.groupBy("id", "quality").agg(F.max("lines").alias("lines"))
    picked = stored(sizes.orderBy(F.xxhash64("id"), "id", "quality").limit(TRAINING_DOCS))
    share = even_share([row.lines for row in picked.select("lines").collect()], TRAINING_LINES)
    rows = texts.join(F.broadcast(picked), "id").select("quality", F.substring_index("text", "\n", share).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", size=SMALL_SLICE_BYTES):
            lines = measure_lines(batch.column("text"))
            ends = np.concatenate([[0], np.cumsum(lines.counts)]).astype(np.int32)
            flat = pa.ListArray.from_arrays(ends * lines.features.shape[1], pa.array(lines.features.ravel()))
            yield pa.record_batch([batch.column("quality"), flat], names=["quality", "features"])

    sample = rows.mapInArrow(measure, "quality int, features array<double>").collect()
    sample.sort(key=lambda row: (row.quality, row.features))
    width = 1 + 3 * MEASURES
    chains = [(min(CHAIN, n - at), row.quality == 1) for row in sample for n in [len(row.features) // width] for at in range(0, n, CHAIN)]
    counts = np.array([size for size, _ in chains], np.int64)
    features = np.array([x for row in sample for x in row.features]).reshape(-1, width)
    return fit_field(Lines(counts, np.ones(len(features)), features), np.array([good for _, good in chains], bool))


def score_quality(docs: DataFrame, field: LineField, name: str = "score") -> DataFrame:
    """``docs`` with the column ``name``: the length-weighted mean chance that a line is good.

    Null texts and texts without words score 0: there is nothing to learn from
    them. All other columns pass through unread, whatever their names but
    ``name``, which is replaced.
    """

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [np.zeros(0)]
            for batch in text_slices([pa.record_batch([column], names=["text"])], "text", size=SMALL_SLICE_BYTES):
                lines = measure_lines(batch.column("text"))
                sums = np.concatenate([[0], np.cumsum(lines.lengths * good_chance(field, lines))])
                sizes = np.concatenate([[0], np.cumsum(lines.lengths)])
                ends = np.cumsum(lines.counts)
                good, size = sums[ends] - sums[lines.starts], sizes[ends] - sizes[lines.starts]
                parts.append(np.clip(good / np.maximum(size, 1), 0, 1))
            yield pa.array(np.concatenate(parts))

    return docs.select(*(docs[c] for c in docs.columns if c != name), score(docs["text"]).alias(name))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fifth of all, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that are not held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    field = train_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    ids_only = docs.select("doc_id", "text", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"))
    return score_quality(ids_only, field).select(
        "doc_id", "held_out", "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")
    )


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that the field does not reject, with their columns unchanged."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    field = train_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    columns, name = docs.columns, "quality_score"
    while name in columns:
        name += "_"
    return score_quality(docs, field, name).where(F.col(name) >= KEEP_FROM).select(columns)
