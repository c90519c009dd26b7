import hashlib

import pytest
import tiktoken

from rowsmith.llm.byte_bpe import document_tokens, encode_texts
from rowsmith.llm.vocabulary import rank_file, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = [
    None, "", " ", "  \n\n x", "it's   I'LL we'd", "  a　 b\x85c\x1cd​e", "naïve 漢字かな 😀👍🏽 ½²٣", "<|endoftext|>",
    "a" * 30_000, "\t\t\r\n", "x\x00y", "é กำ",
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(rank_file())


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_odd_texts(spark, ranks, reference):
    rows = [(i % 10, text, "x") for i, text in enumerate([*ODD_TEXTS, *ODD_TEXTS[:5]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = sorted((r.doc_id, list(r.ids)) for r in encode_texts(docs, ranks).collect())
    assert found == sorted((i, reference.encode_ordinary(text or "")) for i, text, _ in rows)
    assert encode_texts(docs.limit(0), ranks).count() == 0


def test_documents_round_trip(spark, sf_small, reference):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    rows = document_tokens(spark, sf_small).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = reference.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
