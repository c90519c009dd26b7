"""Fingerprints of texts that stay alike when the text is edited.

A walk goes through the characters. At every step a random bit, drawn from the
step and the character, says whether it moves on or stays. The bits are the same
for all texts, so two walks that once stand on matching characters go on
together; after an insertion or deletion they drift until they meet again. What
the walks see, step by step, thus differs in few places if few edits turn one
text into the other: edit distance becomes Hamming distance.

A fingerprint keeps what the walk sees at every 2**level-th step, with the level
set by the text's length so that 100 to 260 samples remain. Texts of different
levels are compared at the steps that both have.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.components import links_by_key
from rowsmith.llm.slices import slice_of
from rowsmith.llm.stored import stored
from rowsmith.llm.text_arrays import text_slices

SAMPLES = 256
PERIOD = 8191
SEEN = 4  # characters that a sample looks at
CHECKED = 64  # steps after which walks beyond their text are called back
SLICE = 6_000_000
BANDS, PICKS, REACH = 16, 2, 48

_BITS = np.random.default_rng(1_604).integers(0, 2, (PERIOD, 256), np.uint8)


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text: its level and its samples, two hex digits each."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    points = np.frombuffer(("".join(texts) + "\0" * (SEEN + CHECKED)).encode("utf-32-le", "surrogatepass"), np.uint32)
    step = np.uint32(2_654_435_761)
    chars = ((points * step) >> np.uint32(24)).astype(np.uint8)
    runs = points.copy()
    for k in range(1, SEEN):
        runs[:-k] = runs[:-k] * np.uint32(31) + points[k:]
    seen = ((runs * step) >> np.uint32(24)).astype(np.uint8)
    starts = np.cumsum(sizes) - sizes
    # The last characters of a text look at themselves only, not at the next text.
    for back in range(1, SEEN):
        at = (starts + sizes - back)[sizes >= back]
        seen[at] = chars[at]
    levels = np.ceil(np.log2(np.maximum(1, 2 * sizes / SAMPLES))).astype(np.int64)
    out = ["00"] * len(texts)
    for level in np.unique(levels):
        rows = np.flatnonzero((levels == level) & (sizes > 0))
        for row, samples in zip(rows, _walk(chars, seen, starts[rows], sizes[rows], 1 << int(level)), strict=True):
            out[row] = f"{level:02x}{samples.hex()}"
    return out


def _walk(chars: np.ndarray, seen: np.ndarray, starts: np.ndarray, sizes: np.ndarray, stride: int) -> list[bytes]:
    """Samples of all walks, which advance together until each has left its text."""
    ends, at, alive = starts + sizes, starts.copy(), np.arange(len(starts))
    columns, counts, step = [], np.zeros(len(starts), np.int64), 0
    while len(alive):
        column = np.zeros(len(starts), np.uint8)
        column[alive] = seen[at]
        columns.append(column)
        counts[alive] += 1
        for step in range(step, step + stride):
            at = at + _BITS[step % PERIOD][chars[at]]
            if step % CHECKED == CHECKED - 1:
                at = np.minimum(at, ends[alive])
        step += 1
        going = at < ends[alive]
        alive, at = alive[going], at[going]
    table = np.stack(columns, axis=1) if columns else np.zeros((len(starts), 0), np.uint8)
    return [row[:count].tobytes() for row, count in zip(table, counts, strict=True)]


def likeness(left: str, right: str) -> float:
    """Share of common steps at which two fingerprints agree, from 0 to 1."""
    a, b = (np.frombuffer(bytes.fromhex(f), np.uint8) for f in (left, right))
    level = max(a[0], b[0])
    a, b = a[1 :: 1 << int(level - a[0])], b[1 :: 1 << int(level - b[0])]
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    n = min(len(a), len(b))
    return float(np.count_nonzero(a[:n] == b[:n]) / max(len(a), len(b)))


def similar_texts(prints: DataFrame, least: float = 0.7) -> DataFrame | None:
    """Pairs of ``doc`` and an earlier ``leader`` whose fingerprints are at least so alike.

    ``prints`` has ``doc`` and ``fingerprint``. Candidates share a band: two
    samples at steps drawn at random from those that texts up to twice as long
    have, too. Equal fingerprints are compared once, by their first ``doc``.
    """
    random = np.random.default_rng(31)
    picks = [sorted(int(x) for x in random.choice(REACH, PICKS, replace=False)) for _ in range(BANDS)]
    once = stored(prints.groupBy("fingerprint").agg(F.min("doc").alias("doc")))
    level = F.conv(F.substring("fingerprint", 1, 2), 16, 10).cast("int")
    bands = []
    for coarser in (0, 1):
        at = [[F.substr("fingerprint", F.lit(3 + 2 * (p << coarser)), F.lit(2)) for p in pick] for pick in picks]
        bands += [F.struct(F.lit(b).alias("band"), F.concat_ws(".", level + coarser, *s).alias("key")) for b, s in enumerate(at)]
    keys = once.select("doc", F.inline(F.array(*bands))).distinct()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("left").to_pylist(), batch.column("right").to_pylist(), strict=True)
            yield batch.select(["doc", "leader"]).filter(pa.array([likeness(a, b) >= least for a, b in both], pa.bool_()))

    def similar(pairs: DataFrame) -> DataFrame:
        left = once.select("doc", F.col("fingerprint").alias("left"))
        right = once.select(F.col("doc").alias("leader"), F.col("fingerprint").alias("right"))
        kind = once.schema["doc"].dataType.simpleString()
        return pairs.join(left, "doc").join(right, "leader").select("doc", "leader", "left", "right").mapInArrow(compare, f"doc {kind}, leader {kind}")

    return links_by_key(keys, similar)


def with_next_text(docs: DataFrame) -> DataFrame:
    """Partitions of ``id``, ``text`` and ``own`` in order of ``doc_id``, each followed by the next partition's first rows.

    Those have ``own`` false; the last partition is followed by the first rows of
    all. Null ids come first, and equal ids are in order of text.
    """
    n = max(2, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = docs.select(docs["doc_id"].alias("id"), F.coalesce(docs["text"], F.lit("")).alias("text"), F.coalesce(docs["doc_id"].cast("long"), F.lit(-(2**63))).alias("key"))
    found = rows.agg(F.min("key"), F.percentile_approx("key", [i / n for i in range(1, n)], 20 * n)).first()
    least, bounds = found[0], sorted({b for b in found[1] or [] if b > found[0]})
    own = slice_of(F.col("key"), bounds)
    before = F.when(F.col("key") == least, len(bounds)).when(F.col("key").isin(bounds), own - 1)
    places = F.array(F.struct(own.alias("slice"), F.lit(True).alias("own")), F.struct(before.alias("slice"), F.lit(False).alias("own")))
    placed = rows.select("id", "text", "key", F.inline(F.filter(places, lambda p: p["slice"].isNotNull())))
    dealt = placed.repartitionById(len(bounds) + 1, F.col("slice").cast("int"))
    return dealt.sortWithinPartitions(F.desc("own"), "key", "text").select("id", "text", "own")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    In the copy, the last half of the text gives way to as many characters from
    the start of the next document.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in text_slices(batches, "text", size=SLICE):
            rows = held + list(zip(*(c.to_pylist() for c in batch.columns), strict=True))
            held = rows[-1:]
            pairs = [(i, text, after) for (i, text, own), (_, after, _) in zip(rows, rows[1:], strict=False) if own]
            if not pairs:
                continue
            edited = [text[: len(text) - len(text) // 2] + after[: len(text) // 2] for _, text, after in pairs]
            # The texts after these are the same ones, moved up by one.
            prints = fingerprints([text for _, text, _ in pairs] + [pairs[-1][2]] + edited)
            own, following, changed = prints[: len(pairs)], prints[1 : len(pairs) + 1], prints[len(pairs) + 1 :]
            columns = {
                "doc_id": pa.array([i for i, _, _ in pairs], batch.column("id").type),
                "n_chars": pa.array([len(text) for _, text, _ in pairs], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest() for text in edited]),
                "fingerprint": pa.array(own),
                "edited_fingerprint": pa.array(changed),
                "near_edited": pa.array([likeness(a, b) for a, b in zip(own, changed, strict=True)]),
                "near_next": pa.array([likeness(a, b) for a, b in zip(own, following, strict=True)]),
            }
            yield pa.RecordBatch.from_pydict(columns)

    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_next_text(docs).mapInArrow(
        compare,
        f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
