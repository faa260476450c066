"""Web archives (WARC 1.1) in which repeated payloads are stored once.

Only a header per page, its payload's digest and length, is shuffled to find
repeats.  Of equal payloads one is written as a response and the others as
revisit records, which refer to it and hold no payload.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmediator.llm.corpus import small_or_shuffled, stage, table
from jobmediator.sources.store import new_run_dir

#: Payloads below this many bytes are always stored; a revisit record would save nothing.
MIN_REVISIT_BYTES = 1000
RECORDS_PER_ARCHIVE = 2000

CRLF = "\r\n"
RECORD_ID = "urn:page:"


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` with ``payload_bytes``, ``payload_digest`` (SHA-1, hex) and
    ``refers_to``: NULL for a response, else the page that holds the payload.

    ``pages`` needs ``page_id`` and ``html`` (NULL: empty).  Of equal payloads
    the page with the largest id is the response; rows that repeat this id
    are responses too.  Pages without an id refer to it like others, and are
    responses where no page with an id has their payload.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.drop("refers_to").withColumns(
        {"payload_bytes": F.octet_length(payload).cast("bigint"), "payload_digest": F.sha1(payload)}
    )
    long = pages.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES)
    originals = long.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    originals = small_or_shuffled(stage(originals.where("n > 1").drop("n"), "warc_originals"))
    other = (F.col("payload_bytes") >= MIN_REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("refers_to"))
    return pages.join(originals, "payload_digest", "left").withColumn("refers_to", F.when(other, F.col("refers_to")))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one record per page to gzipped archives in ``folder``.

    ``pages`` needs ``page_id``, ``url`` and ``html``.  Control characters and
    spaces in a URL are escaped, a NULL URL is written as ``about:blank``.
    """
    pages = resolve_revisits(pages)
    revisit = F.col("refers_to").isNotNull()
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit(CRLF))
    page = lambda c: F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"),
        line("Content-Length", F.col("payload_bytes").cast("string")),
        F.lit(CRLF),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.coalesce("html", F.lit(""))))
    url = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", page("page_id")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.col("payload_digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", page("refers_to")), line("WARC-Profile", F.lit(profile)))).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(CRLF),
        block,
    )
    # A record ends with two line breaks, which the writer puts after each row.
    writer = pages.select(record.alias("value")).write.option("lineSep", CRLF * 2).option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    stream.readline()
    lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
    return dict(x.split(": ", 1) for x in lines)


def parse_archive(archive: bytes) -> Iterator[dict]:
    """The records of a gzipped archive, read one at a time."""
    with gzip.open(io.BytesIO(archive)) as stream:
        while stream.peek(1):
            warc = _headers(stream)
            block = stream.read(int(warc["Content-Length"]))
            stream.read(len(CRLF) * 2)
            http = _headers(body := io.BytesIO(block))
            payload = body.read()
            digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
            if warc["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                raise ValueError(f"{warc['WARC-Record-ID']}: the payload does not match its digest")
            page = lambda name: warc.get(name, "").strip("<>").removeprefix(RECORD_ID) or None
            yield {
                "page_id": page("WARC-Record-ID"),
                "url": warc["WARC-Target-URI"],
                "payload_bytes": int(http["Content-Length"]),
                "payload_digest": digest,
                "record_type": warc["WARC-Type"],
                "refers_to": page("WARC-Refers-To"),
                "payload": payload if warc["WARC-Type"] == "response" else None,
            }


RECORD = "page_id string, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to string"


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``folder``; revisit records have
    a NULL payload."""
    schema = RECORD + (", payload binary" if payloads else "")
    arrow = pa.schema([(n, {"bigint": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (x.split() for x in schema.split(", "))])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows, size = [], 0
                for row in parse_archive(archive.as_py()):
                    rows.append(row if payloads else row | {"payload": None})
                    size += len(rows[-1]["payload"] or b"") + 200
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(records, schema)


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write every page to deduplicated archives on shared storage, and report
    the records read back from them."""
    folder = new_run_dir(spark, "warc")
    write_archives(table(spark, corpus_dir, "pages"), folder)
    page = lambda c: F.col(c).cast("bigint").alias(c)
    return read_archives(spark, folder, payloads=False).select(
        page("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to")
    )
