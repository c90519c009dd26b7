import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from rowsmith.llm.token_counts import LongestMatch, count_tokens, document_token_counts
from rowsmith.llm.vocabulary import rank_file, read_ranks


def cut(word: bytes, pieces: set[bytes]) -> int:
    """Longest match the plain way: try every end from the right."""
    count = at = 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in pieces), None)
        if end is None:
            return 1
        count, at = count + 1, end
    return count


@given(st.sets(st.binary(min_size=1, max_size=5).map(lambda b: bytes(x % 3 for x in b))), st.binary(max_size=20))
def test_counts_equal_plain_longest_match(pieces, word):
    word = bytes(x % 3 for x in word)
    assert LongestMatch(pieces).count(word) == cut(word, pieces)


def test_odd_rows(spark):
    rows = [(1, "ab abc", "x"), (1, "ab abc", "y"), (None, None, None), (2, "", "z"), (3, " \t\n", "z"), (4, "b" * 50_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    pieces = [b" ", b"a", b"b", b"c", b" ab", b"bb"]
    found = sorted(map(tuple, count_tokens(docs, pieces).collect()), key=str)
    assert found == sorted([(1, 2, 3), (1, 2, 3), (None, 0, 0), (2, 0, 0), (3, 0, 0), (4, 1, 25_001)], key=str)
    assert count_tokens(docs.limit(0), pieces).count() == 0


def test_documents(spark, sf_small):
    pieces = set(read_ranks(rank_file()))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    found = {r.doc_id: r for r in document_token_counts(spark, sf_small).collect()}
    assert found.keys() == texts.keys()
    for doc_id in np.random.default_rng(1).choice(sorted(texts), 20, replace=False):
        words = texts[doc_id].encode().split()
        assert found[doc_id].n_words == len(words)
        assert found[doc_id].n_tokens == sum(cut(b" " + w, pieces) for w in words)
