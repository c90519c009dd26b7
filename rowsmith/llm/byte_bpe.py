"""Byte-level BPE encoding and decoding of documents.

Spark cuts texts into words by the tokenizer's pattern. Tasks then encode each
distinct word of a batch once: its bytes are joined, step by step, at the two
neighbouring pieces whose union has the lowest rank. Words and their ids never
leave the task, so nothing but the result is written or sent between machines.
Decoding is a Spark expression: it looks up each id's bytes and concatenates them.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.vocabulary import rank_file, read_ranks

# How the tokenizer cuts text into words; white space is that of Unicode.
WORDS = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words worked on at once, and encoded words that a task remembers; both bound memory only.
SLICE_WORDS = 2_000_000
REMEMBERED = 400_000


def encode_word(word: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Ids of one word: merge the neighbours of lowest rank, the leftmost first, until none has a rank."""
    if word in ranks:
        return (ranks[word],)
    size = len(word)
    end = list(range(1, size + 1)) + [0]  # where the piece that starts here ends; 0 once merged away
    before = list(range(-1, size))  # where the piece to the left starts
    waiting = [(ranks[pair], i, i + 1, i + 2) for i in range(size - 1) if (pair := word[i : i + 2]) in ranks]
    heapq.heapify(waiting)
    while waiting:
        _, left, middle, right = heapq.heappop(waiting)
        if end[left] != middle or end[middle] != right:
            continue
        end[left], end[middle], before[right] = right, 0, left
        for start, cut, stop in ((before[left], left, right), (left, right, end[right])):
            if start >= 0 and stop and (joined := word[start:stop]) in ranks:
                heapq.heappush(waiting, (ranks[joined], start, cut, stop))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[word[at : end[at]]])
        at = end[at]
    return tuple(ids)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids``, the token ids of every text; null and empty texts have none.

    Every row gives one row, repeated ids included; other columns are not read.
    ``ranks`` must hold all 256 single bytes. It travels to the tasks with the
    function: a vocabulary's size does not depend on the documents.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, tuple[int, ...]] = {}
        for batch in _word_slices(batches):
            words = batch.column("words")
            coded = words.flatten().dictionary_encode()
            codes = coded.indices.to_numpy(zero_copy_only=False)
            distinct = []
            for word in coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False):
                if (ids := known.get(word)) is None:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    ids = known[word] = encode_word(word, ranks)
                distinct.append(ids)
            sizes = np.fromiter(map(len, distinct), np.int64, len(distinct))
            flat = np.fromiter((i for ids in distinct for i in ids), np.int32, int(sizes.sum()))
            taken = sizes[codes]
            ends = np.concatenate([[0], np.cumsum(taken)])
            first = (np.cumsum(sizes) - sizes)[codes] - ends[:-1]
            ids = flat[np.repeat(first, taken) + np.arange(ends[-1])]
            per_text = pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False)
            bounds = ends[np.concatenate([[0], np.cumsum(per_text)])].astype(np.int32)
            yield pa.record_batch([batch.column("id"), pa.ListArray.from_arrays(bounds, pa.array(ids))], names=["id", "ids"])

    cut = F.regexp_extract_all(docs[text_col], F.lit(WORDS), F.lit(0))
    rows = docs.select(docs[id_col].alias("id"), cut.alias("words"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def _word_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each holds about ``SLICE_WORDS`` words, one row at least."""
    for batch in batches:
        if batch.num_rows:
            counts = pc.fill_null(pc.list_value_length(batch.column("words")), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(counts, dtype=np.int64) // SLICE_WORDS
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(counts)]
            for low, high in zip(edges, edges[1:], strict=False):
                yield batch.slice(low, high - low)


def _piece_literal(ranks: dict[bytes, int]) -> Column:
    """Pieces in hex, ordered by rank."""
    pieces = [""] * (max(ranks.values(), default=-1) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.hex().upper()
    return F.from_json(F.lit(json.dumps(pieces)), "array<string>")


def decode_ids(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for."""
    pieces = _piece_literal(ranks)
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(pieces, i)), ""))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of every document by the public byte-level ranks, as digests, and the digest of the decoded bytes."""
    ranks = read_ranks(rank_file())
    encoded = encode_texts(spark.read.parquet(f"{source_dir}/documents.parquet"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``doc_id``, the token ids of each text, and the text decoded from them."""
    ranks = read_ranks(rank_file())
    encoded = encode_texts(docs, ranks)
    return encoded.select("doc_id", "ids", F.decode(decode_ids(F.col("ids"), ranks), "UTF-8").alias("text"))
