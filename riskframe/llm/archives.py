"""Conversion of legacy ARC web archives to WARC.

An ARC file starts with a version block that names the fields of its record
lines; version 1 has five fields, version 2 ten.  Every record states the
length of what follows.  The converter reads records by these lengths and
synthesises what WARC asks for: record ids, dates, types and digests.  Of
equal payloads, the latest capture is kept in full and the others refer to it;
of several at the same time, that with the last address.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import saved

REVISIT_BYTES = 1000  # shorter payloads are always kept in full
RECORD = "record_id string, uri string, date timestamp, type string, mime string, head binary, payload binary, sha1 string"
RECORD_END = "\r\n\r\n"
NAMESPACE = uuid.NAMESPACE_URL
HEADER_END = re.compile(rb"\r?\n\r?\n")


def arc_records(name: str, content: bytes) -> Iterator[tuple]:
    """The records of one ARC file, as tuples in the order of RECORD.

    The version block becomes a ``warcinfo`` record, an HTTP answer a
    ``response``, anything else a ``resource``.  A record line that does not
    fit its version, or a length beyond the end of the file, raises
    ValueError."""
    at, fields = 0, ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
    while at < len(content):
        if content[at : at + 1] in b"\r\n":  # between records
            at += 1
            continue
        stop = content.find(b"\n", at)
        line = content[at : stop if stop >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r")
        version = line.startswith("filedesc://")
        values = line.split(" ")
        named = dict(zip(["URL", "IP-address", "Archive-date", "Content-type"] if version else fields, values)) | {"Archive-length": values[-1]}
        if stop < 0 or len(values) < 5 or (not version and len(values) != len(fields)) or not values[-1].isdecimal():
            raise ValueError(f"{name}: no record line at byte {at}")
        start, end = stop + 1, stop + 1 + int(values[-1])
        if end > len(content):
            raise ValueError(f"{name}: record at byte {at} is cut off")
        body = content[start:end]
        if version:
            fields = body.decode("utf-8", "replace").splitlines()[1].split(" ")
        kind, head, payload = "warcinfo" if version else "resource", b"", body
        if not version and body.startswith(b"HTTP/") and (split := HEADER_END.search(body)):
            kind, head, payload = "response", body[: split.end()], body[split.end() :]
        date = datetime.strptime(named["Archive-date"].ljust(14, "0")[:14], "%Y%m%d%H%M%S").replace(tzinfo=UTC)
        record_id = f"urn:uuid:{uuid.uuid5(NAMESPACE, f'{name}#{at}')}"
        yield record_id, named["URL"], date, kind, named["Content-type"], head, payload, hashlib.sha1(payload).hexdigest()
        at = end


def read_arc(archives: DataFrame) -> DataFrame:
    """All records of ARC files given as (path, content), plain or gzipped."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split(" ")[0] for f in RECORD.split(", ")]
        types = [pa.string(), pa.string(), pa.timestamp("us", "UTC"), pa.string(), pa.string(), pa.binary(), pa.binary(), pa.string()]
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                data = content.as_py() or b""
                rows = list(arc_records(path, gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data))
                for k in range(0, len(rows), 500):
                    columns = zip(*rows[k : k + 500])
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return archives.select("path", "content").mapInArrow(run, RECORD)


def mark_revisits(records: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """Add ``original``, a struct of date, record_id and uri of the latest
    capture with the same payload, to responses that repeat it; else null."""
    known = (F.col("type") == "response") & (F.length("payload") >= least)
    latest = F.max(F.struct("date", "uri", "record_id")).alias("original")
    originals = records.where(known).groupBy("sha1").agg(latest, F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    marked = records.join(saved(originals, "archive-originals"), "sha1", "left")
    repeats = known & (F.col("original.record_id") != F.col("record_id"))
    return marked.withColumn("original", F.when(repeats, F.col("original")))


def warc_text(records: DataFrame) -> DataFrame:
    """Every record as the bytes of a WARC 1.1 record without its end, in one
    string column.  A revisit holds only the HTTP header."""
    revisit, http = F.col("original").isNotNull(), F.col("type") == "response"
    kind = F.when(revisit, "revisit").otherwise(F.col("type"))
    when = lambda c: F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    length = F.length("head") + F.when(revisit, 0).otherwise(F.length("payload"))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value.cast("string")), F.lit(""))

    header = F.concat(
        F.lit("WARC/1.1"),
        line("WARC-Type", kind),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", when("date")),
        line("WARC-Target-URI", F.when(F.col("type") != "warcinfo", F.col("uri"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        line("Payload-Length", F.length("payload")),
        line("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        line("WARC-Refers-To", F.concat(F.lit("<"), "original.record_id", F.lit(">"))),
        line("WARC-Refers-To-Target-URI", F.col("original.uri")),
        line("WARC-Refers-To-Date", when("original.date")),
        line("Content-Type", F.when(http, F.lit("application/http; msgtype=response")).otherwise(F.col("mime"))),
        line("Content-Length", length),
        F.lit(RECORD_END),
    )
    payload = F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    return records.select(F.concat(header, F.col("head").cast("string"), payload).alias("record"))


def convert_archives(archives: DataFrame, path: str) -> None:
    """Convert ARC files, given as (path, content), to gzipped WARC files in
    the new folder ``path``.  A file without content has no records, repeated
    records refer to one of them, and no files at all give an empty folder."""
    warc_text(mark_revisits(read_arc(archives))).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """(headers, block) of every record of a folder of gzipped WARC files:
    the named fields with names in lower case, and the content."""
    files = spark.read.format("binaryFile").load(path).select("content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                data, at, headers, blocks = gzip.decompress(content.as_py()), 0, [], []
                while at < len(data):
                    end = data.index(b"\r\n\r\n", at)
                    lines = data[at:end].decode("utf-8", "replace").split("\r\n")
                    if not lines[0].startswith("WARC/"):
                        raise ValueError(f"no WARC record at byte {at}")
                    fields = {k.lower(): v for k, v in (x.split(": ", 1) for x in lines[1:])}
                    at = end + 4 + int(fields["content-length"])
                    headers.append(list(fields.items()))
                    blocks.append(data[end + 4 : at])
                    at += 4
                    if len(blocks) == 500 or at >= len(data):
                        columns = [pa.array(headers, pa.map_(pa.string(), pa.string())), pa.array(blocks, pa.binary())]
                        yield pa.RecordBatch.from_arrays(columns, ["headers", "block"])
                        headers, blocks = [], []

    return files.mapInArrow(run, "headers map<string,string>, block binary")
