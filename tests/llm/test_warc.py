import base64
import gzip
import hashlib
import io
import zlib

from pyspark.sql.functions import spark_partition_id

from rowsmith.llm.warc import archive_pages, encode_record, members_in, read_archives, write_archives


def test_every_cut_finds_each_record_once():
    stored = zlib.compressobj(0, zlib.DEFLATED, 31)
    lookalike = b"WARC/1.1\r\nContent-Length: 40\r\n\r\n" + gzip.compress(b"not a record") + b"\x1f\x8b\x08\x1f\x8b\x08\r\n\r\n"
    archive = encode_record("a", "http://x/", None, b"first" * 50)
    archive += stored.compress(lookalike) + stored.flush() + encode_record("c", None, "a", b"first" * 50)
    whole = list(members_in(io.BufferedReader(io.BytesIO(archive)), 0, len(archive)))
    assert len(whole) == 3
    for step in (1, 7, 100, len(archive)):
        source = io.BufferedReader(io.BytesIO(archive))
        assert [m for s in range(0, len(archive), step) for m in members_in(source, s, s + step)] == whole


def test_round_trip_of_odd_pages(spark, scratch):
    long = "é" * 9_000_000
    rows = [(1, "http://a", "same"), (2, None, "same"), (5, "x\r\ny", "same"), (3, "u", None), (4, "u", ""), (None, "u", "same"),
            (6, "u", long), (7, "u", "once"), (7, "u", "once")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    write_archives(pages, f"{scratch}/w")
    found = read_archives(spark, f"{scratch}/w", range_bytes=300).collect()
    by_id = {r.record_id.removeprefix("urn:page:"): r for r in found}
    assert len(found) == len(rows)
    for key, _, html in rows:
        record, payload = by_id[str(key or "")], (html or "").encode()
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert record.record_type == "revisit" or record.payload == payload
    assert {k: r.refers_to for k, r in by_id.items() if r.refers_to} == {k: "urn:page:5" for k in ("1", "2", "")} | {"3": "urn:page:4"}
    assert by_id["5"].target_uri == "x%0D%0Ay" and by_id["2"].target_uri is None
    write_archives(pages, f"{scratch}/long", revisit_from=5)
    assert {r.record_type for r in read_archives(spark, f"{scratch}/long", with_payload=False).collect()} == {"response"}
    write_archives(pages.limit(0), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0


def test_ranges_are_read_in_several_tasks(spark, scratch):
    pages = spark.range(400).selectExpr("id page_id", "'http://a' url", "repeat(sha2(string(id), 512), 8) html").repartition(4)
    write_archives(pages, f"{scratch}/w")
    found = read_archives(spark, f"{scratch}/w", range_bytes=10_000)
    assert found.count() == 400
    assert found.select(spark_partition_id().alias("task")).distinct().count() > 4


def test_pages(spark, sf_small):
    pages = {p.page_id: (p.html or "").encode() for p in spark.read.parquet(f"{sf_small}/pages.parquet").collect()}
    holder = {html: max(i for i, h in pages.items() if h == html) for html in set(pages.values())}
    found = archive_pages(spark, sf_small).collect()
    assert len(found) == len(pages)
    for row in found:
        html = pages[row.page_id]
        assert row.payload_bytes == len(html)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(html).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if holder[html] == row.page_id else ("revisit", holder[html]))
