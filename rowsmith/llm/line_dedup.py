"""Removing lines that repeat, exactly or nearly, an earlier line of the corpus.

Two lines are similar if their sets of words have a Jaccard similarity of at
least 0.8. Similar lines are found by an exact set-similarity join: words are
ordered by rarity, and similar sets must share one of their first, rarest words.
Sets that share such a word are compared by size, by the word's places in both
orders and by parity bitmaps, which all bound the similarity from above; what
passes is decided on the words themselves.

Equal sets are joined into one first. A large group of slightly different copies
would still give all its pairs, so most of its members are settled before the
join by comparing each with the first line that shares one of a few pairs of minimum
hashes. The join then looks for the remaining lines only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.frequent_words import counts_of, frequent_words
from rowsmith.llm.stored import small_side, stored
from rowsmith.llm.text_arrays import SMALL_SLICE_BYTES, hash_strings, mix, split_words, text_slices

# Similarity from which lines match, as a fraction.
OVER, UNDER = 4, 5
PROBES = 2
LINE_BITS = 40

# Two bitmaps, each for half of all words: one alone fills up with the words of a long line.
PARITIES = ["parity", "other_parity"]
SETS = "id long, at long, low long, high long, size int, parity long, other_parity long, probes array<long>, rare array<int>"


def _tag(text: Column) -> Column:
    """A short hash of the text, above the bits of a line number: tells apart rows that share an id."""
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), LINE_BITS), LINE_BITS)


def _word_sets(batches: Iterator[pa.RecordBatch], frequent: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """A row of ``SETS`` for every line that has words."""
    for batch in text_slices(batches, "text", size=SMALL_SLICE_BYTES):
        lists = pc.split_pattern(batch.column("text").cast(pa.large_string()), "\n")
        text = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
        number = np.arange(len(text)) - np.searchsorted(text, text)
        words = split_words(lists.flatten())
        if not len(words.codes):
            continue
        hashes = hash_strings(words.distinct)
        order = np.lexsort((hashes, counts_of(hashes, frequent)))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        # np.unique would hash the numbers, which takes several times as long as sorting them.
        members = np.sort(words.owner.astype(np.int64) * len(order) + rank[words.codes])
        members = members[np.diff(members, prepend=-1) != 0]
        line, value = members // len(order), hashes[order][members % len(order)]
        first = np.flatnonzero(np.diff(line, prepend=-1))
        size = np.diff(np.append(first, len(line)))
        line = line[first]
        prefix = np.where(size < OVER, 0, size - -(-size * OVER // UNDER) + 1)
        place = np.arange(len(value)) - np.repeat(first, size)
        rare = value[place < np.repeat(prefix, size)].astype(np.uint32).view(np.int32)
        least = [np.minimum.reduceat(mix(value + np.uint64(k)), first) for k in range(2 * PROBES)]
        probes = np.stack([mix(a + mix(b)) for a, b in zip(least[::2], least[1::2], strict=True)], axis=1)
        bit, half = np.uint64(1) << (value >> np.uint64(58)), (value >> np.uint64(57)) & np.uint64(1)
        owner = text[line]
        columns = [
            batch.column("id").take(pa.array(owner)),
            pa.array(batch.column("tag").to_numpy(zero_copy_only=False)[owner] | number[line]),
            pa.array(np.add.reduceat(mix(value), first).view(np.int64)),
            pa.array(np.add.reduceat(mix(value ^ np.uint64(0x5BF03635)), first).view(np.int64)),
            pa.array(size.astype(np.int32)),
            *(pa.array(np.bitwise_xor.reduceat(bit * (half == k), first).view(np.int64)) for k in range(len(PARITIES))),
            pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1, dtype=np.int32) * PROBES), pa.array(probes.ravel().view(np.int64))),
            pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(prefix)]).astype(np.int32)), pa.array(rare)),
        ]
        yield pa.record_batch(columns, names=[c.split()[0] for c in SETS.split(", ")])


def _similar(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Of ``pairs`` (``x`` and ``y``, numbers of sets): the later set of each whose words are similar."""
    pairs = stored(pairs.distinct())
    wanted = stored(pairs.select(F.col("x").alias("number")).union(pairs.select("y")).distinct())
    places = sets.join(small_side(wanted), "number").select("number", "id", "at")
    tag = F.col("at").bitwiseAND(-(1 << LINE_BITS))
    held = places.groupBy(F.col("id").alias("held_id"), tag.alias("held_tag")).agg(F.collect_list(F.struct("number", "at")).alias("places"))
    line_of = lambda at: F.get("lines", at.bitwiseAND((1 << LINE_BITS) - 1).cast("int"))
    words_of = lambda line: F.array_remove(F.array_distinct(F.split(line, r"[\x20\x09-\x0D]+")), "")
    words = stored(
        texts.join(small_side(stored(held)), texts["id"].eqNullSafe(F.col("held_id")) & (texts["tag"] == F.col("held_tag")))
        .select("id", "places", F.split("text", "\n").alias("lines"))
        .select("id", F.inline(F.transform("places", lambda p: F.struct(p["number"].alias("number"), p["at"].alias("at"), line_of(p["at"]).alias("line")))))
        .select("number", F.struct("id", "at").alias("place"), F.transform(words_of(F.col("line")), lambda w: F.xxhash64(w)).alias("words"))
    )
    x = words.select(F.col("number").alias("x"), F.col("place").alias("x_place"), F.col("words").alias("x_words"))
    y = words.select(F.col("number").alias("y"), F.col("place").alias("y_place"), F.col("words").alias("y_words"))
    shared = F.size(F.array_intersect("x_words", "y_words"))
    alike = shared * UNDER >= (F.size("x_words") + F.size("y_words") - shared) * OVER
    later = F.when(F.col("x_place") > F.col("y_place"), F.col("x")).otherwise(F.col("y"))
    return pairs.join(x, "x").join(y, "y").where(alike).select(later.alias("number")).distinct()


def _few_differences(both: Column, x: str, y: str) -> Column:
    """Whether the parity bitmaps of ``x`` and ``y`` allow similar sets, which differ in at most 1/9 of their sizes' sum."""
    first, second = (F.bit_count(F.col(x + p).bitwiseXOR(F.col(y + p))) for p in PARITIES)
    return (first + second) * (OVER + UNDER) <= both * (UNDER - OVER)


def _candidates(sets: DataFrame, settled: DataFrame) -> DataFrame:
    """Pairs of sets that pass all filters, unless both are settled.

    The larger set is looked up by its first fifth of rare words. The smaller one
    needs to be filed under its first ninth only: it shares more of itself.
    """
    flagged = sets.join(small_side(settled).withColumn("settled", F.lit(True)), "number", "left")
    words = flagged.select("number", "size", *PARITIES, F.col("settled").isNull().alias("open"), F.posexplode("rare").alias("place", "word"))
    x, y = words.alias("x"), words.alias("y")
    filed = F.col("y.place") * (OVER + UNDER) <= F.col("y.size") * (UNDER - OVER)
    both = F.col("x.size") + F.col("y.size")
    left = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    # Similar sets share at least 4/9 of their sizes' sum.
    return x.join(
        y,
        (F.col("x.word") == F.col("y.word"))
        & (F.struct("y.size", "y.number") < F.struct("x.size", "x.number"))
        & (F.col("y.size") * UNDER >= F.col("x.size") * OVER)
        # One condition on both sides: Spark then shuffles the words once and reads them twice.
        & F.when(F.col("x.open") | F.col("y.open"), filed)
        & (left * (OVER + UNDER) >= both * OVER)
        & _few_differences(both, "x.", "y."),
    ).select(F.col("x.number").alias("x"), F.col("y.number").alias("y"))


def _distinct_sets(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first of all ``lines`` with equal words, and for sets of words that repeat, ``low``, ``high`` and their ``first`` line.

    Only the hashes of the sets are shuffled; most lines repeat no other.
    """
    place = F.min(F.struct("id", "at", "number")).alias("first")
    repeated = stored(lines.groupBy("low", "high").agg(place, F.count("*").alias("n")).where("n > 1").drop("n"))
    first = F.col("first").isNull() | (F.col("number") == F.col("first.number"))
    return lines.join(small_side(repeated), ["low", "high"], "left").where(first).drop("first"), repeated


def _near_leaders(sets: DataFrame) -> DataFrame:
    """Pairs of each set (``x``) and the first one that shares a pair of minimum hashes with it (``y``), if they can be similar."""
    long = sets.where(F.col("size") >= OVER)
    place = F.min(F.struct("id", "at", "number")).alias("leader")
    shared = long.select("id", "at", "number", F.explode("probes").alias("probe")).groupBy("probe").agg(place, F.count("*").alias("n"))
    shared = stored(shared.where("n > 1").select("probe", F.col("leader.number").alias("y")))
    leaders = long.select(F.col("number").alias("y"), F.struct("size", *PARITIES).alias("leader")).join(small_side(shared), "y")
    probes = long.select(F.col("number").alias("x"), "size", *PARITIES, F.explode("probes").alias("probe"))
    near = probes.join(small_side(stored(leaders)), "probe").where("x != y")
    return near.where(_few_differences(F.col("size") + F.col("leader.size"), "", "leader.")).select("x", "y")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``id``, ``tag`` and ``gone``, the numbers from 0 of the lines to remove, for texts that have any."""
    texts = docs.select(docs["doc_id"].cast("long").alias("id"), _tag(docs["text"]).alias("tag"), docs["text"].alias("text"))
    frequent = frequent_words(docs)
    lines = stored(texts.mapInArrow(lambda batches: _word_sets(batches, frequent), SETS).withColumn("number", F.monotonically_increasing_id()))
    sets, repeated = _distinct_sets(lines)
    settled = stored(_similar(_near_leaders(sets), sets, texts))
    near_sets = stored(settled.union(_similar(_candidates(sets, settled), sets, texts)).distinct())
    near = stored(sets.join(small_side(near_sets), "number").select("low", "high"))
    # Lines equal to a near one go with it; of others that repeat, the first stays.
    known = near.withColumn("stays", F.lit(None).cast("struct<id:bigint,at:bigint>"))
    known = known.union(repeated.join(small_side(near), ["low", "high"], "left_anti").select("low", "high", F.struct("first.id", "first.at")))
    number = F.col("at").bitwiseAND((1 << LINE_BITS) - 1)
    return (
        lines.select("id", "at", "low", "high")
        .join(small_side(stored(known)), ["low", "high"])
        .where(F.col("stays").isNull() | (F.struct("id", "at") != F.col("stays")))
        .groupBy("id", (F.col("at") - number).alias("tag"))
        .agg(F.collect_set(number.cast("int")).alias("gone"))
    )


def drop_repeated_lines(docs: DataFrame, removed_col: str = "lines_removed") -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``, and their number in ``removed_col``.

    A line goes if an earlier line, by ``doc_id`` and then by place in the text,
    has similar words, whether or not that line stays itself. Lines without words
    stay; null and empty texts pass through. Null ids come first. Rows that share
    an id are ordered by a hash of their texts, and rows equal in both are one
    document, which keeps or loses its lines in every copy. Other columns pass
    through.
    """
    gone = small_side(stored(repeated_lines(docs))).withColumnsRenamed({"id": "gone_id", "tag": "gone_tag", "gone": "gone_lines"})
    kept = [F.col(f"d.{c}") for c in docs.columns if c not in ("text", removed_col)]
    same = F.col("d.doc_id").eqNullSafe(F.col("g.gone_id")) & (_tag(F.col("d.text")) == F.col("g.gone_tag"))
    numbered = F.transform(F.split("d.text", "\n"), lambda line, i: F.struct(i.alias("i"), line.alias("line")))
    rest = F.transform(F.filter(numbered, lambda p: ~F.array_contains("g.gone_lines", p["i"])), lambda p: p["line"])
    text = F.when(F.col("g.gone_lines").isNull(), F.col("d.text")).otherwise(F.array_join(rest, "\n"))
    removed = F.coalesce(F.size("g.gone_lines"), F.lit(0))
    return docs.alias("d").join(gone.alias("g"), same, "left").select(*kept, text.alias("text"), removed.alias(removed_col))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its lines that repeat no earlier line of the corpus."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs)


def keep_new_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents without repeated lines; those that lose every line with words go."""
    name = "lines_removed"
    while name in docs.columns:
        name += "_"
    rest = drop_repeated_lines(docs, name)
    emptied = (F.col(name) > 0) & ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    sized = rest.where(~emptied)
    if "n_chars" in docs.columns:
        sized = sized.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return sized.select(docs.columns)
