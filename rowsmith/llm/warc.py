"""Web archives: writing pages as WARC records and reading archives in parallel.

Archives hold one gzip member per record. Members are compressed in tasks and
written by Spark's own file writer, so that lost tasks are retried and only
complete output appears.

Reading splits large archives into byte ranges. A task searches its range for
the first bytes of a gzip member and tries to decode a WARC header there: bytes
that only look like a member fail this test and are passed over. A record
belongs to the range in which it starts, and may end in the next.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.text_arrays import text_slices
from rowsmith.session import checkpoint_root

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 32 * 1024 * 1024
# Ranges are read in a task each, up to this number of tasks.
MOST_TASKS = 20_000
BLOCK = 16 * 1024
RECORDS_PER_BATCH = 256
ID_PREFIX = "urn:page:"
# Every record carries the same date, so that a repeated run writes the same bytes.
WRITTEN = "1970-01-01T00:00:00Z"

RECORDS = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def _clean(value: str) -> str:
    """Control characters in a header value, percent-encoded."""
    return "".join(f"%{ord(c):02X}" if ord(c) < 32 or ord(c) == 127 else c for c in value)


def encode_record(record_id: str, url: str | None, refers_to: str | None, payload: bytes) -> bytes:
    """One gzip member: a response, or a revisit of ``refers_to`` that leaves the payload out.

    A revisit keeps the http header of the full response, and with it the length.
    """
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    header = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>"]
    header += [f"WARC-Date: {WRITTEN}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        header.append(f"WARC-Target-URI: {_clean(url)}")
    if refers_to:
        header += [f"WARC-Refers-To: <{refers_to}>"]
        header += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    else:
        block += payload
    header += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", revisit_from: int = 0
) -> None:
    """Write a record per row into new archives under ``folder``.

    Of rows whose payloads are equal and at least ``revisit_from`` bytes long,
    those with the largest id hold the payload and the others revisit it. Null
    html is an empty payload. A null id is smaller than any other, and its
    record has the id ``urn:page:``; rows that repeat an id repeat the record id.
    """
    payload = F.coalesce(F.encode(F.col("html"), "UTF-8"), F.lit(b""))
    rows = pages.select(
        pages[id_col].cast("string").alias("id"), pages[id_col].alias("key"), pages[url_col].alias("url"), pages[html_col].alias("html")
    )
    digests = rows.select("key", "id", F.length(payload).alias("size"), F.sha2(payload, 256).alias("digest"))
    shared = (
        digests.where(F.col("size") >= revisit_from)
        .groupBy("digest")
        .agg(F.max_by("id", "key").alias("holder"), F.count("*").alias("copies"))
        .where("copies > 1 and holder is not null")
        .select("digest", "holder")
    )
    records = (
        rows.withColumn("digest", F.sha2(payload, 256))
        .join(shared, "digest", "left")
        .select("id", "url", "html", F.when(~F.col("holder").eqNullSafe(F.col("id")), F.col("holder")).alias("holder"))
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            columns = (batch.column(name).to_pylist() for name in ("id", "url", "html", "holder"))
            members = [
                encode_record(ID_PREFIX + (key or ""), url, holder and ID_PREFIX + holder, (html or "").encode())
                for key, url, html, holder in zip(*columns, strict=True)
            ]
            yield pa.record_batch([pa.array(members, pa.binary())], names=["member"])

    # The text writer ends each value with a separator. A member ends with its
    # length in four bytes, the last of which is 0 below 16 MB; that byte is left
    # to the separator. Longer records get an empty member after them.
    empty = zlib.compressobj(6, zlib.DEFLATED, 31).flush()
    member = F.col("member")
    whole = F.when(F.substring(member, -1, 1) == F.lit(b"\0"), member).otherwise(F.concat(member, F.lit(empty)))
    (
        records.mapInArrow(compress, "member binary")
        .select(whole.alias("member"))
        .select(F.expr("substring(member, 1, length(member) - 1)").cast("string").alias("value"))
        .write.option("lineSep", "\0")
        .text(folder)
    )


def _member(source: io.BufferedReader, at: int) -> tuple[bytes, int] | None:
    """The WARC record whose gzip member starts at ``at`` and where the member ends, or None."""
    source.seek(at)
    unpack = zlib.decompressobj(31)
    parts: list[bytes] = []
    taken = size = 0
    try:
        while not unpack.eof:
            block = source.read(BLOCK)
            if not block:
                return None
            taken += len(block)
            part = unpack.decompress(block)
            if part:
                parts.append(part)
                size += len(part)
            if size >= 5 and not b"".join(parts[:5])[:5] == b"WARC/":
                return None
    except zlib.error:
        return None
    return (b"".join(parts), at + taken - len(unpack.unused_data)) if size >= 5 else None


def members_in(source: io.BufferedReader, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Place and content of every record whose member starts from ``start`` up to ``end``."""
    at = start
    while at < end:
        source.seek(at)
        block = source.read(BLOCK)
        found = block.find(MAGIC)
        if found < 0:
            if len(block) < len(MAGIC):
                return
            at += len(block) - len(MAGIC) + 1
            continue
        at += found
        if at >= end:
            return
        if (member := _member(source, at)) is None:
            at += 1
            continue
        yield at, member[0]
        at = member[1]


def _fields(header: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def decode_record(record: bytes) -> tuple:
    """A record's columns in the order of ``RECORDS``; digest and length are those of the full payload."""
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(header)
    block = rest[: int(fields.get("content-length", len(rest)))]
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit":
            size = int(_fields(http).get("content-length", 0))
    if kind != "revisit":
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    return bare("warc-record-id"), kind, fields.get("warc-target-uri"), bare("warc-refers-to"), size, digest, payload


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of the gzip WARC files under ``folder``, read in ranges of ``range_bytes``.

    Columns as in ``RECORDS``; ``payload`` is null without ``with_payload``, which
    saves sending it out of the task. Files without a record give no row. The
    files must lie in a store that Arrow opens (local or mounted, HDFS, S3, GCS).
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")
    ranges = files.where("length > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start")
    )
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    names = [column.split()[0] for column in RECORDS.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((p, s) for b in batches for p, s in zip(*(c.to_pylist() for c in b.columns), strict=True)):
            system, inner = FileSystem.from_uri(path)
            rows, held = [], 0
            with io.BufferedReader(system.open_input_file(inner), 1 << 20) as source:
                for _, record in members_in(source, start, start + range_bytes):
                    row = decode_record(record)
                    rows.append(row if with_payload else (*row[:-1], None))
                    held += len(record) if with_payload else 0
                    if len(rows) == RECORDS_PER_BATCH or held > RANGE_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
            if rows:
                yield batch_of(rows)

    return ranges.repartition(max(1, min(ranges.count(), MOST_TASKS))).mapInArrow(read, RECORDS)


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the crawled pages as archives in a new folder beside the checkpoints and list the records read back."""
    folder = f"{checkpoint_root(spark)}/archives/{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), folder)
    page = lambda column: F.expr(f"try_cast(substring({column}, {len(ID_PREFIX) + 1}) as bigint)")
    return read_archives(spark, folder, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
