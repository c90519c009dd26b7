"""Which tokens of one tokenizer stand where which tokens of another stand.

Two tokenizers cut the same text at different places. Between two neighbouring
places where both cut lies a group: the shortest stretch that is whole tokens on
both sides. Every token of a group is linked with every token of the other side.
Tasks find the groups; Spark then counts over all documents how often two token
ids are linked and tells for each document how usual its links are.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.byte_bpe import WORDS
from rowsmith.llm.shared_cuts import shared_cuts
from rowsmith.llm.stored import stored
from rowsmith.llm.text_arrays import text_slices
from rowsmith.llm.vocabulary import rank_file, read_ranks

PIECE_TOKENIZER = "piece_bpe_32k.model"
# Bytes of text aligned at once, and links of one group written out one by one; both bound memory only.
SLICE_BYTES = 2_000_000
LARGE_GROUP = 4096
# Pairs with more than 1 / HOT_PAIRS of all linked pairs are broadcast; there are fewer than HOT_PAIRS.
HOT_PAIRS = 500_000


@dataclass
class Side:
    """One tokenizer: the bytes each id stands for, their number, and the id in text before each mark."""

    pieces: list[bytes]
    lengths: np.ndarray
    written: pa.Array  # "id," for every id, then "id" and the other mark

    @classmethod
    def of(cls, pieces: list[bytes], end_mark: str) -> Side:
        written = pa.array([f"{i}{mark}" for mark in (",", end_mark) for i in range(len(pieces))])
        return cls(pieces, np.fromiter(map(len, pieces), np.int64, len(pieces)), written)


class TokenizerPair:
    """A byte-level BPE tokenizer, given by its ranks, and a piece tokenizer."""

    def __init__(self, rank_path: str, piece_path: str):
        ranks = read_ranks(rank_path)
        self.bytewise = tiktoken.Encoding("bytewise", pat_str=WORDS.removeprefix("(?U)"), mergeable_ranks=ranks, special_tokens={})
        self.piecewise = model = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.a = Side.of(sorted(ranks, key=ranks.__getitem__), "|")
        pieces = [
            bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())
        ]
        self.b = Side.of(pieces, ";")

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of every text on both sides; none where the tokens do not spell a blank and the text."""
        a = [self.bytewise.encode_ordinary(f" {text}") if text else [] for text in texts]
        b = self.piecewise.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            if text and not f" {text}".encode() == _spelled(a[i], self.a) == _spelled(b[i], self.b):
                a[i], b[i] = [], []
        return a, b


def _spelled(ids: list[int], side: Side) -> bytes:
    return b"".join(map(side.pieces.__getitem__, ids))


@cache
def tokenizer_pair(rank_path: str, piece_path: str) -> TokenizerPair:
    """The tokenizers, read once in each worker process."""
    return TokenizerPair(rank_path, piece_path)


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids, and the index of each text's first one with the total at the end."""
    starts = np.concatenate([[0], np.cumsum([len(i) for i in ids], dtype=np.int64)])
    return np.fromiter(chain.from_iterable(ids), np.int64, starts[-1]), starts


def align(pair: TokenizerPair, texts: list[str]) -> tuple[dict[str, np.ndarray | list], np.ndarray, np.ndarray, np.ndarray]:
    """Groups of every text, and its linked id pairs.

    Returns columns with one value a text (``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``groups_sha256``) and three arrays with one value for each
    distinct pair of a text: the text's index, the pair (a number made of both
    ids) and how many times it is linked.
    """
    a_ids, b_ids = pair.encode(texts)
    (a, a_starts), (b, b_starts) = _flat(a_ids), _flat(b_ids)
    a_cuts = np.concatenate([[0], np.cumsum(pair.a.lengths[a])])
    b_cuts = np.concatenate([[0], np.cumsum(pair.b.lengths[b])])
    filled = np.diff(a_starts) > 0
    cuts = shared_cuts(a_cuts, b_cuts, a_starts[:-1][filled], a_starts[1:][filled])
    a_first, b_first = cuts, np.searchsorted(b_cuts, a_cuts[cuts])
    n_a, n_b = np.diff(a_first), np.diff(b_first)
    groups = np.searchsorted(cuts, a_starts)  # each text's first group
    links = np.concatenate([[0], np.cumsum(n_a * n_b)])
    columns = {
        "n_a": np.diff(a_starts), "n_b": np.diff(b_starts), "n_groups": np.diff(groups), "n_links": np.diff(links[groups] if len(cuts) else groups),
        "groups_sha256": _group_digests(pair, a, b, a_first, b_first, groups),
    }
    return columns, *_linked_pairs(pair, a, b, a_first, b_first, groups)


def _group_digests(pair: TokenizerPair, a, b, a_first, b_first, groups) -> list[str]:
    """Digest of each text's groups, written like ``1,2|3;4|5,6``; '' for a text without tokens."""
    if not len(a):
        return [""] * (len(groups) - 1)
    n_a, n_b = np.diff(a_first), np.diff(b_first)
    a_at = np.arange(len(a)) + np.repeat(b_first[:-1], n_a)  # tokens of a group: those of A, then those of B
    b_at = np.arange(len(b)) + np.repeat(a_first[1:], n_b)
    last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    last_a[a_first[1:] - 1] = last_b[b_first[1:] - 1] = True
    written = np.empty(len(a) + len(b), np.int64)
    written[a_at] = a + last_a * len(pair.a.pieces)
    written[b_at] = b + last_b * len(pair.b.pieces) + len(pair.a.written)
    spelled = pa.chunked_array([pair.a.written, pair.b.written]).combine_chunks().take(pa.array(written)).cast(pa.large_string())
    ends = np.frombuffer(spelled.buffers()[1], np.int64)[: len(written) + 1]
    data = memoryview(spelled.buffers()[2])
    bounds = ends[(a_first + b_first)[groups]]
    return [hashlib.sha256(data[lo : hi - 1]).hexdigest() if hi > lo else "" for lo, hi in zip(bounds[:-1], bounds[1:], strict=True)]


def _linked_pairs(pair: TokenizerPair, a, b, a_first, b_first, groups) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct linked pairs of each text and their number: text index, pair, times."""
    n_a, n_b, size_b = np.diff(a_first), np.diff(b_first), len(pair.b.pieces)
    text = np.repeat(np.arange(len(groups) - 1), np.diff(groups))
    large = n_a * n_b > LARGE_GROUP
    # One link for each token of A and each of B beside it.
    repeats = np.repeat(np.where(large, 0, n_b), n_a)
    begins = np.repeat(b_first[:-1], n_a)
    steps = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    pairs = np.repeat(a, repeats) * size_b + b[np.repeat(begins, repeats) + steps]
    texts, times = np.repeat(np.repeat(text, n_a), repeats), np.ones(len(pairs), np.int64)
    parts = [(texts, pairs, times)]
    # A long stretch without a shared cut mostly repeats a few tokens, so those are paired once each.
    for g in np.flatnonzero(large):
        left, of_left = np.unique(a[a_first[g] : a_first[g + 1]], return_counts=True)
        right, of_right = np.unique(b[b_first[g] : b_first[g + 1]], return_counts=True)
        linked = (left[:, None] * size_b + right).ravel()
        parts.append((np.full(len(linked), text[g]), linked, np.outer(of_left, of_right).ravel()))
    texts, pairs, times = (np.concatenate(column) for column in zip(*parts, strict=True))
    size = len(pair.a.pieces) * len(pair.b.pieces)
    keys = texts * size + pairs
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], np.diff(keys) != 0])[: len(keys)])
    return *np.divmod(keys[first], size), np.add.reduceat(times[order], first) if len(first) else times


def aligned_documents(docs: DataFrame, rank_path: str, piece_path: str) -> DataFrame:
    """Every document's token counts, groups and linked pairs.

    Returns ``row`` (a number for each row), ``doc_id``, ``n_a``, ``n_b``,
    ``n_groups``, ``n_links``, ``groups_sha256``, ``pairs`` and ``times``. Null and
    empty texts, and texts that the tokens do not spell, have no tokens. Every row
    gives one row, repeated ids included; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(rank_path, piece_path)
        for batch in text_slices(batches, "text", size=SLICE_BYTES):
            columns, texts, pairs, times = align(pair, [text or "" for text in batch.column("text").to_pylist()])
            bounds = pa.array(np.searchsorted(texts, np.arange(batch.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(values)) for values in (pairs, times.astype(np.int32))]
            values = [batch.column("row"), batch.column("doc_id"), *map(pa.array, columns.values()), *lists]
            yield pa.record_batch(values, names=["row", "doc_id", *columns, "pairs", "times"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    counts = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    return rows.mapInArrow(run, f"row long, doc_id {kind}, {counts}, pairs array<long>, times array<int>")


def pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """How many documents hold each linked pair, and whether that is the most for its id of the first side."""
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")))
    first_id = F.expr(f"pair div {size_b}")
    # One row for each id of a vocabulary, whose size does not depend on the documents.
    most = counts.groupBy(first_id.alias("a")).agg(F.max("documents").alias("most"))
    return counts.join(F.broadcast(most), first_id == F.col("a")).select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def link_documents(docs: DataFrame, rank_path: str, piece_path: str) -> DataFrame:
    """Token groups of every document and how usual its links are in the whole corpus.

    Adds to the counts of ``aligned_documents`` ``n_best``, the links whose pair is
    found in as many documents as any other pair with its first id, and
    ``count_sum``, the documents with the link's pair summed over all links.
    """
    aligned = stored(aligned_documents(docs, rank_path, piece_path))
    counts = stored(pair_counts(aligned, sentencepiece.SentencePieceProcessor(model_file=piece_path).get_piece_size()))
    total = counts.agg(F.sum("documents")).first()[0] or 0
    common = F.col("documents") * F.lit(HOT_PAIRS) > F.lit(total)
    hot, rest = F.broadcast(counts.where(common)), counts.where(~common)
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    usual = [
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    ]
    # Links of common pairs are summed up where they are; only the others travel to their counts.
    near = links.join(hot, "pair").groupBy("row").agg(*usual)
    far = links.join(hot, "pair", "left_anti").join(rest, "pair").groupBy("row").agg(*usual)
    sums = near.unionByName(far).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).drop("row")


def document_alignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document alike."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    linked = link_documents(docs, rank_file(), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER))
    return linked.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
