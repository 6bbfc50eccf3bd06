"""Web archives written and read as tables of payload chunks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpair.sources.tables import table
from airpair.streaming.scratch import run_folder

#: Payload bytes per chunk, about.
CHUNK_BYTES = 1 << 20
#: Payloads shorter than this are stored each time.
LEAST_SHARED = 1000
_BATCH_BYTES = 8 << 20
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

CHUNKS = "record_id string, chunk int, record_type string, refers_to string, url string, payload_bytes long, digest string, last boolean, data binary"


def _pieces(payload: bytes, size: int) -> Iterator[bytes]:
    """Cut UTF-8 into pieces of about ``size`` bytes, never inside a character; an empty payload is one piece."""
    at = 0
    while True:
        end = min(at + size, len(payload))
        while end < len(payload) and payload[end] & 0xC0 == 0x80:
            end += 1
        yield payload[at:end]
        at = end
        if at >= len(payload):
            return


def chunk_payloads(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Rows (record, chunk number) with a part of the payload and the SHA-1 of all up to there.

    ``pages`` has ``record_id``, ``refers_to``, ``url`` and ``payload``, where a
    null payload is empty.  A record that refers to another carries no data.
    """

    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        held = 0
        for b in batches:
            for record, refers, url, payload in zip(*(c for c in b.columns)):
                body = payload.as_buffer().to_pybytes() if payload.is_valid else b""
                digest, done = hashlib.sha1(), 0
                for n, data in enumerate([body] if refers.is_valid else _pieces(body, chunk_bytes)):
                    digest.update(data)
                    done += len(data)
                    kept = b"" if refers.is_valid else data
                    out.append((record.as_py(), n, "revisit" if refers.is_valid else "response", refers.as_py(), url.as_py(),
                                len(body), digest.hexdigest(), done == len(body), kept))
                    held += len(kept) + 200
                    if held >= _BATCH_BYTES:
                        yield _batch(out)
                        out, held = [], 0
        if out:
            yield _batch(out)

    rows = pages.select("record_id", "refers_to", "url", F.col("payload").cast("binary"))
    return rows.mapInArrow(chunked, CHUNKS)


_TYPES = [pa.string(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.bool_(), pa.binary()]
_NAMES = [c.split()[0] for c in CHUNKS.split(", ")]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=_NAMES)


def _record(written_at: str) -> F.Column:
    """The archive record of a chunk row; chunks after the first are continuation records."""
    first = F.col("chunk") == 0
    http = F.when(first, F.format_string(_HTTP.replace("{}", "%d"), "payload_bytes")).otherwise("")
    data = F.col("data").cast("string")
    urn = lambda c: F.concat(F.lit("<urn:record:"), c, F.lit(">"))
    many = ~(first & F.col("last"))
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(first, F.col("record_type")).otherwise("continuation")),
        F.concat(F.lit("WARC-Record-ID: "), urn(F.when(first, F.col("record_id")).otherwise(F.concat_ws("/", "record_id", "chunk")))),
        F.lit(f"WARC-Date: {written_at}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        F.when(first, F.lit("Content-Type: application/http; msgtype=response")),
        F.when(F.col("record_type") == "revisit", F.concat(F.lit("WARC-Refers-To: "), urn(F.col("refers_to")))),
        F.when(F.col("record_type") == "revisit",
               F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(first & F.col("last"), F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"))),
        F.when(many, F.concat(F.lit("WARC-Segment-Number: "), F.col("chunk") + 1)),
        F.when(~first, F.concat(F.lit("WARC-Segment-Origin-ID: "), urn(F.col("record_id")))),
        F.when(~first & F.col("last"), F.concat(F.lit("WARC-Segment-Total-Length: "), F.col("payload_bytes") + F.length(
            F.format_string(_HTTP.replace("{}", "%d"), "payload_bytes")))),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.octet_length("data")),
    ]
    return F.concat(F.concat_ws("\r\n", *fields), F.lit("\r\n\r\n"), http, data, F.lit("\r\n"))


def write_archives(pages: DataFrame, folder: str, written_at: str = "2000-01-01T00:00:00Z", chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write one compressed archive per partition of ``pages`` into the new folder ``folder``."""
    lines = chunk_payloads(pages, chunk_bytes).select(_record(written_at).alias("value"))
    lines.write.option("lineSep", "\r\n").option("compression", "gzip").text(folder)


def _fields(lines: Iterator[bytes], line: bytes) -> dict[str, str]:
    """Header fields up to the blank line; ``line`` is the one read last."""
    found = {}
    while line:
        name, _, value = line.partition(b":")
        found[name.decode().lower()] = value.strip().decode()
        line = next(lines)
    return found


def _content(lines: Iterator[bytes], length: int) -> Iterator[bytes]:
    """The ``length`` bytes that follow, line by line with their line ends."""
    line = next(lines)
    while True:
        yield line
        length -= len(line)
        if length <= 0:
            return
        yield b"\r\n"
        length -= 2
        line = next(lines) if length else b""


def _chunk_rows(lines: Iterator[bytes], with_data: bool) -> Iterator[tuple]:
    record = None
    for line in lines:
        if not line.startswith(b"WARC/"):
            continue
        head = _fields(lines, next(lines))
        kind, length = head["warc-type"], int(head["content-length"])
        if kind != "continuation":
            http = _fields(lines, next(lines))
            length -= len(_HTTP.format(http["content-length"]))
            refers = head.get("warc-refers-to")
            record = [head["warc-record-id"][12:-1], -1, kind, refers and refers[12:-1], head.get("warc-target-uri"), int(http["content-length"])]
            digest, done = hashlib.sha1(), 0
        record[1] += 1
        kept = []
        if length:
            for data in _content(lines, length):
                digest.update(data)
                done += len(data)
                if with_data:
                    kept.append(data)
        revisit = record[2] == "revisit"
        yield (*record, head["warc-payload-digest"][5:] if revisit else digest.hexdigest(), revisit or done == record[5], b"".join(kept))


def read_archives(spark: SparkSession, folder: str, with_data: bool = True) -> DataFrame:
    """The chunk rows of all archives in ``folder``, as :func:`chunk_payloads` makes them.

    A file is read as a stream; no record is held whole.  ``digest`` is
    computed from the data read, but for revisits, which name theirs.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (x.as_buffer().to_pybytes() for b in batches for x in b.column(0))
        out: list[tuple] = []
        held = 0
        for row in _chunk_rows(lines, with_data):
            out.append(row)
            held += len(row[-1]) + 200
            if held >= _BATCH_BYTES:
                yield _batch(out)
                out, held = [], 0
        if out:
            yield _batch(out)

    return spark.read.option("lineSep", "\r\n").text(folder).select(F.col("value").cast("binary")).mapInArrow(chunks, CHUNKS)


def with_referents(pages: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """Add ``refers_to``: the largest id with the same payload, for all other records of that payload.

    Payloads under ``least`` bytes refer to nothing, nor do those whose ids are all null.
    """
    digest, size = F.sha1(F.col("payload").cast("binary")), F.octet_length("payload")
    hashed = pages.withColumns({"_digest": F.coalesce(digest, F.lit("")), "_bytes": F.coalesce(size, F.lit(0))})
    shared = (hashed.where(F.col("_bytes") >= least).groupBy("_digest", "_bytes")
              .agg(F.max("page_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1 and _first is not null").drop("_n"))
    other = F.col("_first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_first"))
    return hashed.join(shared, ["_digest", "_bytes"], "left").withColumn(
        "refers_to", F.when(other, F.col("_first"))).drop("_digest", "_bytes", "_first")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to archives, read these back, and report each record."""
    pages = with_referents(table(spark, base_dir, "pages").select("page_id", "url", F.col("html").alias("payload")))
    folder = run_folder(spark, "archives")
    write_archives(pages.select(F.coalesce(F.col("page_id").cast("string"), F.lit("none")).alias("record_id"),
                                F.col("refers_to").cast("string"), "url", "payload"), folder)
    ends = read_archives(spark, folder, with_data=False).where("last")
    return ends.select(F.expr("try_cast(record_id as bigint)").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
                       "record_type", F.col("refers_to").cast("long"))
