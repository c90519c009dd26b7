"""Classes of near-duplicate documents by consistent weighted sampling.

A document is the set of its runs of five words, each weighted by how often it
occurs there and how few other documents have it, copies left out. Improved consistent weighted
sampling draws, with randomness shared by all documents, elements that two
documents have in common as often as their weighted Jaccard similarity. Bands of
three such samples are the keys under which similar documents meet.

Under each key, every document is compared with the first one, on the texts
themselves. Then those too different from it are compared with all that they are
not yet linked with. So a large group of copies costs about a comparison per copy,
not per pair, and copies of copies stay in one class. Where very many unlike
documents have a key in common, only those that also share one of their rarest
runs are compared, which all similar ones do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.components import components, links_by_key
from rowsmith.llm.frequent_words import Frequent, counts_of, frequent_items
from rowsmith.llm.stored import small_side, stored
from rowsmith.llm.text_arrays import SMALL_SLICE_BYTES, mix, split_words, text_slices, window_hashes, windows_inside

RUN = 5
SIMILAR = 0.8
BANDS, ROWS = 10, 3
# Characters of the texts that are weighed together, and of those whose distinct runs are counted in one task.
SLICE_CHARS, PART_CHARS = 2_000_000, 8_000_000
# Pairs sent to Python at once. Each has two texts and their runs, and Spark keeps the memory that its largest batch took.
PAIRS = 500
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Random numbers are dealt by 16 bits of a run's hash, four samples to a hash.
POOL_BITS = 16
# A run is sorted with its text as one number: the text's place in a batch above the bits of the run's hash.
RUN_BITS = 48
TEXTS = 1 << (64 - RUN_BITS)


@dataclass
class Runs:
    """Distinct word runs of many texts in order of text and hash, with their counts."""

    owner: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def word_runs(texts: pa.Array) -> Runs:
    """Runs of ``RUN`` words of each text; a shorter text with words is one run."""
    if len(texts) > TEXTS:
        parts = [word_runs(texts[i : i + TEXTS]) for i in range(0, len(texts), TEXTS)]
        owner = np.concatenate([p.owner + i * TEXTS for i, p in enumerate(parts)])
        return Runs(owner, np.concatenate([p.hashes for p in parts]), np.concatenate([p.counts for p in parts]))
    words = split_words(texts)
    hashes = words.hashes()
    inside = windows_inside(words, RUN)
    whole, owner = window_hashes(hashes, RUN)[inside], words.owner[: len(inside)][inside]
    short = np.flatnonzero((words.counts > 0) & (words.counts < RUN))
    value = np.zeros(len(short), np.uint64)
    for k in range(RUN - 1):
        there = words.counts[short] > k
        value[there] = mix(value[there] + hashes[words.starts[short[there]] + k])
    owner, hashes = np.concatenate([owner, short]), np.concatenate([whole, value])
    bits = np.uint64(RUN_BITS)
    runs = np.sort((owner.astype(np.uint64) << bits) | (hashes >> np.uint64(64 - RUN_BITS)))
    new = np.ones(len(runs), bool)
    new[1:] = runs[1:] != runs[:-1]
    first = np.flatnonzero(new)
    runs = runs[first]
    return Runs((runs >> bits).astype(np.int64), runs & np.uint64((1 << RUN_BITS) - 1), np.diff(np.append(first, len(owner))))


@dataclass
class Rarity:
    """Weights of word runs: the log of all documents over those with the run, at least ``rare``."""

    frequent: Frequent
    n_docs: int
    rare: float

    def weights(self, runs: Runs) -> np.ndarray:
        having = np.maximum(counts_of(runs.hashes, self.frequent), self.rare)
        return runs.counts * np.log1p(self.n_docs / having)


# Weights for which every run is as rare as any other.
EVEN = Rarity((np.zeros(0, np.uint64), np.zeros(0, np.int64)), 1, 1)


def _copies(signed: DataFrame) -> DataFrame:
    """Each ``doc`` that shares a key with an earlier one or is a repeated row, from bands under even weights."""
    keys = _band_keys(signed)
    shared = keys.groupBy("band", "key").agg(F.min("doc").alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = keys.join(shared, ["band", "key"]).where("doc != earliest").select("doc")
    repeated = signed.groupBy("doc").agg(F.count("*").alias("n")).where("n > 1").select("doc")
    return stored(later.union(repeated).distinct())


def _lists(rows: np.ndarray, n_rows: int, values: np.ndarray) -> pa.ListArray:
    """``values`` as one list for each of ``n_rows``; ``rows`` says in rising order where each belongs."""
    ends = np.cumsum(np.bincount(rows, minlength=n_rows))
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(values))


def _flat(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy() if isinstance(lists, pa.ChunkedArray) else lists.flatten().to_numpy()


def run_counts(sliced: DataFrame, n_chars: int) -> DataFrame:
    """For each ``slice`` of texts, lists of its word runs that several documents have, and how many have them.

    Documents marked as ``copy`` are not counted. So a large group of near copies
    does not make its own runs look common, and its edits weighty. A slice sends
    each distinct run once to the task that counts it, however many of its texts
    have it.
    """
    parts = min(TEXTS, 1 + n_chars // PART_CHARS)

    def distinct_runs(key: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
        runs = word_runs(texts["text"].combine_chunks())
        single = ~texts["copy"].to_numpy()
        hashes, at = np.unique(runs.hashes, return_inverse=True)
        having = np.bincount(at, single[runs.owner], len(hashes)).astype(np.int32)
        part = ((hashes * np.uint64(parts)) >> np.uint64(RUN_BITS)).astype(np.int64)
        numbers = np.arange(parts, dtype=np.int32)
        lists = [_lists(part, parts, values) for values in (hashes.view(np.int64), having)]
        return pa.table([numbers, np.full(parts, key[0].as_py()), *lists], names=["part", "slice", "runs", "having"])

    def count(part: pa.Table) -> pa.Table:
        runs, at = np.unique(_flat(part["runs"]), return_inverse=True)
        having = np.bincount(at, _flat(part["having"]), len(runs)).astype(np.int32)[at]
        several = having > 1
        row = np.repeat(np.arange(len(part)), pc.list_value_length(part["runs"]).to_numpy())[several]
        lists = [_lists(row, len(part), values[several]) for values in (runs[at], having)]
        return pa.table([part["slice"], *lists], names=["slice", "runs", "having"])

    sent = sliced.groupBy("slice").applyInArrow(distinct_runs, "part int, slice long, runs array<long>, having array<int>")
    return sent.groupBy("part").applyInArrow(count, "slice long, runs array<long>, having array<int>")


def rarity_of(n_docs: int, *counted: tuple[pa.ChunkedArray | pa.Array, pa.ChunkedArray | pa.Array]) -> Rarity:
    """Weights from lists of runs and of the documents that have them; all other runs are in one document."""
    runs, first = np.unique(np.concatenate([_flat(runs) for runs, _ in counted]).view(np.uint64), return_index=True)
    return Rarity((runs, np.concatenate([_flat(having) for _, having in counted])[first]), n_docs, 1)


@cache
def _random_pools() -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each sample, the slopes, log scales and shifts that runs are dealt; the same in every task."""
    random, size = np.random.default_rng(20_100_613), 1 << POOL_BITS
    short = lambda numbers: numbers.astype(np.float32)
    return [(short(random.gamma(2, 1, size)), short(np.log(random.gamma(2, 1, size))), short(random.random(size))) for _ in range(BANDS * ROWS)]


def _draw(pool: tuple[np.ndarray, np.ndarray, np.ndarray], pick: np.ndarray | slice, log: np.ndarray | np.float32) -> tuple[np.ndarray, np.ndarray]:
    """Level of the log weights under their random numbers, and the value whose minimum is drawn."""
    slope, scale, shift = (numbers[pick] for numbers in pool)
    level = np.floor(log / slope + shift)
    return level, scale - slope * (level - shift) - slope


@lru_cache(maxsize=1)
def _values(log: np.float32) -> list[np.ndarray]:
    """For each sample, the values of all random numbers under one log weight."""
    return [_draw(pool, slice(None), log)[1] for pool in _random_pools()]


def sample_bands(runs: Runs, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts that have runs, and for each of them its ``BANDS`` keys.

    Most runs have the same weight, so their values are looked up in a table of
    all random numbers; only the other runs are worked out one by one.
    """
    first = np.flatnonzero(np.diff(runs.owner, prepend=-1))
    keys = np.zeros((len(first), BANDS), np.uint64)
    if not len(first):
        return first, keys
    sizes = np.diff(np.append(first, len(runs.owner)))
    logs = np.log(weights).astype(np.float32)
    common = np.partition(logs, len(logs) // 2)[len(logs) // 2]
    others = np.flatnonzero(logs != common)
    for k, (pool, values) in enumerate(zip(_random_pools(), _values(common), strict=True)):
        part = k % (64 // POOL_BITS)
        if part == 0:
            spread = mix(runs.hashes + np.uint64(k + 1))
        pick = ((spread >> np.uint64(part * POOL_BITS)) & np.uint64((1 << POOL_BITS) - 1)).view(np.int64)
        value = values[pick]
        value[others] = _draw(pool, pick[others], logs[others])[1]
        lowest = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, first), sizes))
        # Equal values: the smallest hash, the first of its text, is drawn.
        drawn = lowest[np.flatnonzero(np.diff(runs.owner[lowest], prepend=-1))]
        level = _draw(pool, pick[drawn], logs[drawn])[0]
        element = mix(runs.hashes[drawn] + level.astype(np.int64).view(np.uint64))
        keys[:, k // ROWS] = mix(keys[:, k // ROWS] + element)
    return runs.owner[first], keys


def similarity(left: pa.Array, right: pa.Array, rarity: Rarity) -> np.ndarray:
    """Weighted Jaccard similarity of texts side by side; 0 where either has no words.

    A text that stands in many pairs is split into runs once.
    """
    if len(left) > TEXTS:
        return np.concatenate([similarity(left[i : i + TEXTS], right[i : i + TEXTS], rarity) for i in range(0, len(left), TEXTS)])
    sides = []
    for texts in (left, right):
        encoded = texts.dictionary_encode("encode")
        runs = word_runs(encoded.dictionary)
        weight, sizes = rarity.weights(runs), np.bincount(runs.owner, minlength=len(encoded.dictionary))
        sides.append((encoded.indices.to_numpy(zero_copy_only=False), runs, weight, sizes, np.bincount(runs.owner, weight, len(sizes))))
    (a, runs, weight, sizes, total), (b, others, other_weight, _, other_total) = sides
    if not len(runs.owner) or not len(others.owner):
        return np.zeros(len(left))
    # The runs of each pair's left text, looked up among those of its right text.
    pair = np.repeat(np.arange(len(a)), sizes[a])
    ends = np.cumsum(sizes[a])
    run = np.arange(len(pair)) + np.repeat(np.cumsum(sizes)[a] - ends, sizes[a])
    bits = np.uint64(RUN_BITS)
    known = (others.owner.astype(np.uint64) << bits) | others.hashes
    wanted = (b[pair].astype(np.uint64) << bits) | runs.hashes[run]
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    same = known[at] == wanted
    shared = np.bincount(pair[same], np.minimum(weight[run[same]], other_weight[at[same]]), len(a))
    either = total[a] + other_total[b] - shared
    return shared / np.where(either > 0, either, 1)


SIGNED = "id long, tag long, low long, high long, bands array<long>"


def _sign(docs: pa.RecordBatch | pa.Table, runs: Runs, rarity: Rarity) -> list[pa.Array]:
    """The columns of ``SIGNED`` for the texts that have ``runs``."""
    owner, keys = sample_bands(runs, rarity.weights(runs))
    first = np.flatnonzero(np.diff(runs.owner, prepend=-1))
    counted = runs.hashes * (2 * runs.counts.astype(np.uint64) + np.uint64(1))
    sums = [np.add.reduceat(mix(part), first) if len(first) else np.zeros(0, np.uint64) for part in (counted, ~counted)]
    bands = pa.ListArray.from_arrays(pa.array(np.arange(len(owner) + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel().view(np.int64)))
    ids = docs.select(["id", "tag"]).take(pa.array(owner))
    return [*ids.columns, *(pa.array(part.view(np.int64)) for part in sums), bands]


def _even_signatures(texts: DataFrame) -> DataFrame:
    """``doc`` (id and hash of a text), a 128-bit key of its runs, and its bands under even weights; texts with words only."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", size=SMALL_SLICE_BYTES):
            yield pa.record_batch(_sign(batch, word_runs(batch.column("text")), EVEN), names=["id", "tag", "low", "high", "bands"])

    return texts.mapInArrow(sign, SIGNED).select(F.struct("id", "tag").alias("doc"), "low", "high", "bands")


def _signatures(texts: DataFrame, copies: DataFrame, n_docs: int) -> DataFrame:
    """The same with bands under the runs' weights, and lists of each text's runs that other documents have, with their number."""
    n_chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    marked = texts.withColumn("doc", F.struct("id", "tag")).join(small_side(copies).withColumn("copy", F.lit(True)), "doc", "left")
    number = F.pmod(F.xxhash64("id", "tag"), F.lit(1 + n_chars // SLICE_CHARS))
    sliced = marked.where("text is not null").select("id", "tag", "text", F.coalesce("copy", F.lit(False)).alias("copy"), number.alias("slice"))

    def sign(docs: pa.Table, counted: pa.Table) -> pa.Table:
        runs, rarity = word_runs(docs["text"].combine_chunks()), rarity_of(n_docs, (counted["runs"], counted["having"]))
        having = counts_of(runs.hashes, rarity.frequent)
        owners, row = np.unique(runs.owner, return_inverse=True)
        several = having > 0
        lists = [_lists(row[several], len(owners), values[several]) for values in (runs.hashes.view(np.int64), having.astype(np.int32))]
        return pa.table([*_sign(docs, runs, rarity), *lists], names=["id", "tag", "low", "high", "bands", "runs", "having"])

    both = sliced.groupBy("slice").cogroup(run_counts(sliced, n_chars).groupBy("slice"))
    signed = both.applyInArrow(sign, f"{SIGNED}, runs array<long>, having array<int>")
    return signed.select(F.struct("id", "tag").alias("doc"), "low", "high", "bands", "runs", "having")


def _band_keys(signed: DataFrame) -> DataFrame:
    """A row with ``doc``, ``band`` and ``key`` for each band of each document."""
    return signed.select("doc", F.posexplode("bands").alias("band", "key"))


def _with_counts(docs: DataFrame, texts: DataFrame, signed: DataFrame) -> DataFrame:
    """``doc``, ``text``, ``runs`` and ``having`` of each ``doc`` in ``docs``."""
    keyed, counts = texts.select(F.struct("id", "tag").alias("doc"), "text"), signed.select("doc", "runs", "having")
    named = small_side(stored(docs.distinct()))
    return keyed.join(named, "doc").join(small_side(stored(counts.join(named, "doc").dropDuplicates(["doc"]))), "doc")


def rare_part(runs: Runs, rarity: Rarity, frequent: Frequent) -> np.ndarray:
    """Places of each text's rarest runs, enough of them that similar texts have one in common.

    The runs left out weigh less than ``SIMILAR`` of their text. All texts order
    their runs alike, by their counts in ``frequent``, so two that share none of
    the rarest share less than that.
    """
    weight = rarity.weights(runs)
    order = np.lexsort((runs.hashes, counts_of(runs.hashes, frequent), runs.owner))
    total = np.bincount(runs.owner, weight)
    before = np.cumsum(weight[order]) - weight[order]
    start = np.flatnonzero(np.diff(runs.owner, prepend=-1))
    before -= np.repeat(before[start], np.diff(np.append(start, len(order))))
    # A little more than needed, for sums that are rounded.
    return order[before <= (1 - SIMILAR + 1e-6) * total[runs.owner]]


def _rare_runs(docs: DataFrame, texts: DataFrame, signed: DataFrame, n_docs: int) -> DataFrame:
    """``doc`` and ``part`` for the rarest runs of each ``doc`` in ``docs``, by how many of these documents have them."""
    both = stored(_with_counts(docs, texts, signed))
    frequent = frequent_items(both, "text", lambda batch: np.unique(word_runs(batch).hashes, return_counts=True), size=SMALL_SLICE_BYTES)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", size=SMALL_SLICE_BYTES):
            runs = word_runs(batch.column("text"))
            rare = rare_part(runs, rarity_of(n_docs, (batch["runs"], batch["having"])), frequent)
            yield pa.record_batch([batch.column("doc").take(pa.array(runs.owner[rare])), pa.array(runs.hashes[rare].view(np.int64))], names=["doc", "part"])

    return both.mapInArrow(rarest, f"doc {both.schema['doc'].dataType.simpleString()}, part long").distinct()


def _verified(pairs: DataFrame, texts: DataFrame, signed: DataFrame, n_docs: int) -> DataFrame:
    """The ``pairs`` of ``doc`` and ``leader`` whose texts are similar."""
    pairs = stored(pairs)
    leaders = _with_counts(pairs.select(F.col("leader").alias("doc")), texts, signed).dropDuplicates(["doc"])
    first = stored(leaders.withColumnsRenamed({"doc": "leader", "text": "other", "runs": "other_runs", "having": "other_having"}))
    members = _with_counts(pairs.select("doc"), texts, signed).join(small_side(pairs), "doc")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", "other", size=SMALL_SLICE_BYTES):
            rarity = rarity_of(n_docs, (batch["runs"], batch["having"]), (batch["other_runs"], batch["other_having"]))
            close = similarity(batch.column("text"), batch.column("other"), rarity) >= SIMILAR
            yield batch.select(["doc", "leader"]).filter(pa.array(close))

    both = members.join(small_side(first), "leader").select("doc", "leader", "text", "other", "runs", "having", "other_runs", "other_having")
    kind = both.schema["doc"].dataType.simpleString()
    spark = both.sparkSession
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(PAIRS))
    try:
        return stored(both.mapInArrow(compare, f"doc {kind}, leader {kind}").distinct())
    finally:
        spark.conf.set(BATCH_ROWS, before)


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc`` and ``first`` for every text with words: the text and the first text of its class.

    Both are structs of an id (``doc_id``) and a hash of the text (``tag``), in
    order of id, nulls first. Texts with the same word runs are in one class, as
    are texts linked by similarities of at least ``SIMILAR``. Rows equal in id and
    text are one text.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("id"), F.xxhash64(docs["text"]).alias("tag"), docs["text"].alias("text"))
    signed = stored(_even_signatures(texts))
    copies = _copies(signed)
    n_docs = signed.join(small_side(copies), "doc", "left_anti").count()
    signed = stored(_signatures(texts, copies, n_docs))
    sets = stored(signed.groupBy("low", "high").agg(F.min("doc").alias("doc"), F.first("bands").alias("bands")))
    compared = (texts, signed, n_docs)
    links = links_by_key(_band_keys(sets), lambda pairs: _verified(pairs, *compared), lambda docs: _rare_runs(docs, *compared))
    found = sets.select("low", "high", F.col("doc").alias("first"))
    if links is not None:
        roots = components(links.select(F.col("doc").alias("a"), F.col("leader").alias("b")))
        found = found.join(roots, F.col("first") == F.col("node"), "left").select("low", "high", F.coalesce("root", "first").alias("first"))
    return signed.join(found, ["low", "high"]).select("doc", "first")


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with ``class_id``, the smallest id among its near duplicates; its own id if it has none."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    classes = duplicate_classes(docs).distinct()
    keyed = docs.select("doc_id", F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("tag")).alias("doc"))
    return keyed.join(classes, "doc", "left").select("doc_id", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.id")).alias("class_id"))


def keep_first_of_class(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The first document of each class of near duplicates, and all texts without words; columns unchanged.

    Of rows equal in id and text, one is kept.
    """
    classes = stored(duplicate_classes(docs).groupBy("doc", "first").agg(F.count("*").alias("n")))
    ids = [F.col("doc.id").alias("other_id"), F.col("doc.tag").alias("other_tag")]
    same = docs["doc_id"].cast("long").eqNullSafe(F.col("other_id")) & (F.xxhash64(docs["text"]) == F.col("other_tag"))
    repeated = classes.where("doc = first and n > 1").select(ids)
    if repeated.isEmpty():
        return docs.join(classes.where("doc != first").select(ids), same, "left_anti")
    once = docs.join(classes.where("doc != first or n > 1").select(ids), same, "left_anti")
    return once.union(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
