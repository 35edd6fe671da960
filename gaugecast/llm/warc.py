"""Writing pages as WARC archives, the same bytes in every run, and reading them back.

Pages are put in order of their ids and cut into ranges of about equal size.  The ranges
depend on the pages alone, not on the cluster, and each is written by one task that
rolls to a new file once enough compressed bytes are out.  Every record is a gzip member
of its own, with headers and digests made anew from the payload.  Files appear under
temporary names, are renamed when whole, and count only if the manifest names them.

A payload that an earlier page holds already is written as a revisit: headers without
the payload, pointing to the page that has it.
"""

from __future__ import annotations

import hashlib
import io
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugecast import session
from gaugecast.llm import tables
from gaugecast.llm.files import committed, one_task_each, shared

RANGE_BYTES = 32 << 20
FILE_BYTES = 256 << 20
LEAST_REVISIT = 100  # bytes of payload from which copies become revisits
CAPTURED = "1970-01-01T00:00:00Z"  # pages carry no capture time
LEVEL = 3


def range_starts(sizes: DataFrame, range_bytes: int = RANGE_BYTES) -> list[int]:
    """The first id of each range but the first, from ``page_id, n_bytes``: one number a range.

    Sizes are summed in order of the ids: within sorted partitions first, then over the
    partitions' totals.
    """
    spark, folder = sizes.sparkSession, session.run_folder(sizes.sparkSession, "page-sizes")
    ordered = sizes.groupBy("page_id").agg(F.sum("n_bytes").alias("n_bytes")).repartitionByRange("page_id")
    ordered.withColumn("part", F.spark_partition_id()).write.parquet(folder)
    ordered = spark.read.schema("page_id long, n_bytes long, part int").parquet(folder)
    totals = ordered.groupBy("part").agg(F.sum("n_bytes").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    totals = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("part").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)
    place = F.col("base") + F.coalesce(F.sum("n_bytes").over(inside), F.lit(0))
    numbered = ordered.join(totals, "part").select("page_id", F.floor(place / range_bytes).alias("range"))
    starts = numbered.groupBy("range").agg(F.min("page_id").alias("first")).orderBy("range").collect()
    return [r["first"] for r in starts[1:]]


def _record(page: int | None, copy: int, url: str | None, payload: bytes, revisits: int | None) -> bytes:
    """One record as a gzip member.  A revisit holds the HTTP headers only."""
    digest = hashlib.sha256(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisits is not None else http + payload
    headers = {
        "WARC-Type": "response" if revisits is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}:{copy}>",
        "WARC-Date": CAPTURED,
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~") or "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisits is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<urn:page:{revisits}:0>"
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, range_bytes: int = RANGE_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Writes a record for every row of ``pages`` and returns the manifest.

    ``pages`` has ``page_id, url, html``; the payload is the html in UTF-8, empty where it
    is null.  Of equal payloads of at least 100 bytes the smallest id is the response and
    larger ones revisit it; rows that repeat an id are written as often as they occur.  A
    null id comes first and never revisits.  An empty table gives an empty manifest,
    ``path, n_records, n_bytes``.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    narrow_folder = session.run_folder(spark, "page-digests")
    pages.select("page_id", F.octet_length(html).cast("long").alias("n_bytes"), F.sha2(html.cast("binary"), 256).alias("digest")).write.parquet(narrow_folder)
    narrow = spark.read.parquet(narrow_folder)
    large = narrow.where(F.col("n_bytes") >= LEAST_REVISIT)
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").drop("last")
    revisits = large.join(firsts, "digest").where("page_id > first").select("page_id", "digest", "first")

    starts = np.array(range_starts(narrow.select("page_id", "n_bytes"), range_bytes), np.int64)

    @F.pandas_udf("int")
    def range_of(page: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, page.fillna(-(1 << 63)).astype("int64"), "right").astype("int32"))

    # A marker row tells the writer, just before a page's own rows, which payloads it revisits.
    markers = revisits.select("page_id", F.lit(None).cast("string").alias("url"), "digest", "first").distinct()
    own = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.lit(None).cast("long").alias("first"))
    both = own.unionByName(markers.withColumnRenamed("digest", "html")).withColumn("range", range_of("page_id"))
    dealt = both.repartitionById(len(starts) + 1, F.col("range")).sortWithinPartitions("page_id", F.asc_nulls_last("first"), "url", "html")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for piece in range(0, batch.num_rows, 256) for row in zip(*(c.to_pylist() for c in batch.slice(piece, 256).columns)))
        marks: dict[str, int] = {}
        marked = now = None
        copy = number = records = size = 0
        stack, stream, path, current = ExitStack(), None, "", None

        def done() -> pa.RecordBatch:
            stack.close()
            return pa.record_batch([[path], [records], [size]], names=["path", "n_records", "n_bytes"])

        with stack:
            for page, url, text, first, part in rows:
                if first is not None:
                    marks = marks if marked == page else {}
                    marks[text], marked = first, page
                    continue
                if stream is not None and (part != current or size >= file_bytes):
                    yield done()
                    stream = None
                if stream is None:
                    number = number + 1 if part == current else 0
                    current, records, size = part, 0, 0
                    path = f"{folder}/pages-{part:06d}-{number:04d}.warc.gz"
                    stream = stack.enter_context(committed(path))
                copy = copy + 1 if records and page == now else 0
                now, payload = page, text.encode()
                revisit = marks.get(hashlib.sha256(payload).hexdigest()) if marked == page and page is not None else None
                data = _record(page, copy, url, payload, revisit)
                stream.write(data)
                records, size = records + 1, size + len(data)
            if stream is not None:
                yield done()

    schema = "path string, n_records long, n_bytes long"
    dealt.mapInArrow(write, schema).write.parquet(f"{folder}/manifest")
    return spark.read.schema(schema).parquet(f"{folder}/manifest")


def _records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a file, which is never held whole."""
    import gzip

    store, path = shared(path)
    with store.open_input_stream(path, compression=None) as raw, io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20) as file:
        while line := file.readline():
            if line.startswith(b"WARC/"):
                headers = {}
                while (line := file.readline().strip()):
                    name, _, value = line.decode().partition(": ")
                    headers[name] = value
                yield headers, file.read(int(headers["Content-Length"]))


def read_archives(manifest: DataFrame) -> DataFrame:
    """All records that a manifest names, checked against their digests.

    Returns ``page_id, url, payload_bytes, payload_digest, record_type, refers_to, html``,
    with ``html`` null for revisits.
    """

    def page_of(name: str | None) -> int | None:
        number = name.split(":")[2] if name else "None"
        return None if number == "None" else int(number)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for path in (p for b in batches for p in b["path"].to_pylist()):
            rows, held = [], 0
            for headers, block in _records(path):
                http, _, payload = block.partition(b"\r\n\r\n")
                length = int(http.rpartition(b"Content-Length: ")[2])
                digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                response = headers["WARC-Type"] == "response"
                if response and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
                    raise ValueError(f"{path}: {headers['WARC-Record-ID']} doesn't match its digest")
                refers = page_of(headers.get("WARC-Refers-To"))
                rows.append((page_of(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], length, digest, headers["WARC-Type"], refers, payload.decode() if response else None))
                held += len(block)
                if held > 8 << 20:
                    yield batch_of(rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows)

    names = {"page_id": "long", "url": "string", "payload_bytes": "long", "payload_digest": "string", "record_type": "string", "refers_to": "long", "html": "string"}
    schema = pa.schema([(n, pa.int64() if k == "long" else pa.string()) for n, k in names.items()])
    return one_task_each(manifest.select("path")).mapInArrow(read, ", ".join(f"{n} {k}" for n, k in names.items()))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages with copies as revisits, and lists what the archives hold."""
    manifest = write_archives(tables.load(spark, data_dir, "pages"), session.run_folder(spark, "archives"))
    return read_archives(manifest).drop("url", "html")
