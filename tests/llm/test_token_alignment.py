"""Token groups, links and their counts equal a plain walk over both token lists."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from rowsmith.llm.shared_cuts import shared_cuts
from rowsmith.llm.token_alignment import PIECE_TOKENIZER, TokenizerPair, document_alignments
from rowsmith.llm.vocabulary import rank_file

DOCS = "doc_id long, text string, pairs string, row int"
TEXTS = [
    "The quick brown fox jumps over the lazy dog.", "The quick brown fox", "", None, " ", "  two  blanks ", "a▁b", "<|endoftext|> <s> </s>",
    "Überraschung, 12345678 Stück!", "日本語のテキスト 🙂🙃", "=" * 9001, "x" * 5000 + " end", "tab\tand\r\nline\x00", "é é", "word " * 30_000,
]


@given(st.sets(st.integers(1, 60), min_size=1), st.sets(st.integers(1, 60), min_size=1))
def test_shared_cuts_are_the_common_places(a, b):
    a_cuts, b_cuts = (np.array([0, *sorted(side), 61]) for side in (a, b))
    found = shared_cuts(a_cuts, b_cuts, np.array([0]), np.array([len(a_cuts) - 1]))
    assert a_cuts[found].tolist() == sorted({0, 61} | (a & b))


def walk(pair, bytewise, text):
    """Groups of one text as (ids of A, ids of B), walking along both lists."""
    text = text or ""
    a = bytewise.encode(" " + text, add_special_tokens=False).ids if text else []
    b = pair.piecewise.encode(text)
    spelled = [b"".join(side.pieces[i] for i in ids) for side, ids in ((pair.a, a), (pair.b, b))]
    if not text or spelled != [(" " + text).encode()] * 2:
        return []
    groups, i, j = [], 0, 0
    while i < len(a):
        left, right = [a[i]], [b[j]]
        i, j = i + 1, j + 1
        at_a, at_b = len(pair.a.pieces[left[0]]), len(pair.b.pieces[right[0]])
        while at_a != at_b:
            if at_a < at_b:
                left.append(a[i])
                at_a, i = at_a + len(pair.a.pieces[a[i]]), i + 1
            else:
                right.append(b[j])
                at_b, j = at_b + len(pair.b.pieces[b[j]]), j + 1
        groups.append((left, right))
    return groups


def test_equals_a_plain_walk(spark, scratch):
    folder = os.environ["TOKENIZER_DIR"]
    pair = TokenizerPair(rank_file(), os.path.join(folder, PIECE_TOKENIZER))
    bytewise = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    bytewise.encode_special_tokens = True
    docs = [(i, text, "clash", 1) for i, text in enumerate(TEXTS)] + [(0, TEXTS[0], "clash", 1), (None, TEXTS[1], None, None)]
    links = []
    for _, text, *_ in docs:
        found = Counter()
        for left, right in walk(pair, bytewise, text):
            for x, n in Counter(left).items():
                for y, m in Counter(right).items():
                    found[x, y] += n * m
        links.append(found)
    held = Counter(link for found in links for link in found)
    most = Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    expected = []
    for (doc_id, text, *_), found in zip(docs, links, strict=True):
        groups = walk(pair, bytewise, text)
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        expected.append((
            doc_id, sum(len(left) for left, _ in groups), sum(len(right) for _, right in groups), len(groups), sum(found.values()),
            sum(n for link, n in found.items() if held[link] == most[link[0]]), sum(n * held[link] for link, n in found.items()),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        ))
    spark.createDataFrame(docs, DOCS).write.parquet(f"{scratch}/documents.parquet")
    got = document_alignments(spark, scratch)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
    assert sum(e[1] > 0 for e in expected) > 10


def test_empty_table(spark, scratch):
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch}/documents.parquet")
    assert document_alignments(spark, scratch).collect() == []
