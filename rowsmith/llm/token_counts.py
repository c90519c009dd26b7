"""Token counts of documents by greedy longest match, without building the tokens.

A vocabulary becomes a trie with failure links. When the next byte does not
continue the trie path, the longest pieces on the path are settled: each node
holds how many pieces that pops and the node for the bytes left over. Every
byte is thus looked at once and each link only shortens the path, so a word
costs time in step with its length, whatever the vocabulary.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rowsmith.llm.text_arrays import split_words, text_slices
from rowsmith.llm.vocabulary import rank_file, read_ranks

ROOT = 0


class LongestMatch:
    """Counts the pieces that greedy longest match cuts a byte string into."""

    def __init__(self, pieces: Iterable[bytes]):
        self.child: dict[int, int] = {}  # node * 256 + byte -> node
        ends, size = set(), 1
        for piece in pieces:
            node = ROOT
            for byte in piece:
                key = node << 8 | byte
                if key not in self.child:
                    self.child[key] = size
                    size += 1
                node = self.child[key]
            ends.add(node)
        ends.discard(ROOT)
        # fail: node for what is left after the pops; None if no piece fits.
        self.fail: list[int | None] = [None] * size
        self.pops = [0] * size
        self._link(ends)

    def _link(self, ends: set[int]) -> None:
        below: dict[int, list[tuple[int, int]]] = {}
        for key, node in self.child.items():
            below.setdefault(key >> 8, []).append((key & 255, node))
        queue = deque([ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in below.get(parent, ()):
                queue.append(node)
                if node in ends:
                    self.fail[node], self.pops[node] = ROOT, 1
                    continue
                left, popped = self.fail[parent], self.pops[parent]
                while left is not None and (left << 8 | byte) not in self.child:
                    popped += self.pops[left]
                    left = self.fail[left]
                if left is not None:
                    self.fail[node], self.pops[node] = self.child[left << 8 | byte], popped

    def count(self, word: bytes) -> int:
        """Pieces of ``word``; a word that cannot be cut into pieces is one unknown token."""
        child, fail, pops = self.child, self.fail, self.pops
        node: int | None = ROOT
        count = 0
        for byte in word:
            while (following := child.get(node << 8 | byte)) is None:
                count += pops[node]
                node = fail[node]
                if node is None:
                    return 1
            node = following
        while node != ROOT:
            count += pops[node]
            node = fail[node]
            if node is None:
                return 1
        return count


def count_tokens(docs: DataFrame, pieces: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words and tokens of every document.

    Words are runs of characters other than ASCII white space. Each is matched
    with one blank before it, the way vocabularies of running text mark the
    start of a word. Null and empty texts have no words and no tokens. Every
    row gives one row, repeated ids included; other columns are not read.

    Returns ``id_col``, ``n_words`` and ``n_tokens``. ``pieces`` travels to the
    tasks with the function: it is a vocabulary, whose size does not depend on
    the documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LongestMatch(pieces)
        for batch in text_slices(batches, "text"):
            words = split_words(batch.column("text"))
            distinct = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
            lengths = np.fromiter((matcher.count(b" " + w) for w in distinct), np.int64, len(distinct))
            tokens = np.concatenate([[0], np.cumsum(lengths[words.codes])])[words.starts]
            yield pa.record_batch(
                [batch.column("id"), pa.array(words.counts), pa.array(np.diff(tokens))],
                names=["id", "n_words", "n_tokens"],
            )

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_words long, n_tokens long").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words and tokens of every document by the public byte-level vocabulary."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return count_tokens(docs, list(read_ranks(rank_file())))
