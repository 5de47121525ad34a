"""Legacy ARC archives converted to WARC, and reading both.

An ARC file starts with a block that names its version, and each record with a line of
space-separated fields that depend on it; the last field is the length of what follows.
The converter makes up what WARC wants besides: record ids, dates in ISO form, record
types and SHA-1 digests of payloads. Of records with equal payloads only one keeps its
payload, as ``response``; the others become ``revisit`` records that refer to it.

Archives are read with Spark, one file a row, and unpacked as streams inside tasks. Which
record revisits which is settled on digests alone; payloads are read once more to be
written and never shuffle while the list of revisits is small. Archives should be of the
usual size (up to about a gigabyte), since a task holds one packed file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.storage import stored

#: The fields of a record's first line, by the version that the file's first block names.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "type", "length"],
    "2": ["url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"],
}
#: The HTTP header with the number of a capture; of equal payloads the largest number keeps its payload.
NUMBER_HEADER = "X-Capture-Number"
BATCH_BYTES = 8 << 20
#: Revisits that tasks may get as a whole; each takes some 150 bytes.
BROADCAST_ROWS = 200_000
ARC_SCHEMA = "archive string, record long, number long, url string, ip string, date string, headers binary, payload binary"


def _unpacked(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _header(block: bytes, name: str) -> str | None:
    for line in block.split(b"\r\n"):
        key, colon, value = line.partition(b":")
        if colon and key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def _number(headers: bytes) -> int | None:
    value = _header(headers, NUMBER_HEADER)
    return int(value) if value else None


def read_arc_file(content: bytes) -> Iterator[dict]:
    """The captures of one archive; blocks end where their declared length says."""
    file, fields = _unpacked(content), None
    while line := file.readline():
        values = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        if values == [""]:
            continue
        block = file.read(int(values[-1]))
        if values[0].startswith("filedesc://"):
            fields = ARC_FIELDS[block.split(b" ", 1)[0].decode()]
            continue
        if fields is None or len(values) < len(fields):
            raise ValueError(f"not an ARC record: {line[:200]!r}")
        values = [" ".join(values[: len(values) - len(fields) + 1]), *values[len(values) - len(fields) + 1 :]]  # URLs may hold spaces
        found = dict(zip(fields, values, strict=True))
        headers, gap, payload = block.partition(b"\r\n\r\n")
        if not (gap and headers.startswith(b"HTTP/")):
            headers, payload = b"", block
        yield {"url": found["url"], "ip": found["ip"], "date": found["date"], "headers": headers, "payload": payload,
               "number": _number(headers)}


def _batches(rows: Iterator[dict], schema: pa.Schema, size) -> Iterator[pa.RecordBatch]:
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, total = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture of all ARC archives under ``path``."""
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ARC_SCHEMA.split(", "))])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                for i, found in enumerate(read_arc_file(content.as_py())):
                    yield {"archive": name.as_py(), "record": i} | found

    return _files(spark, path).mapInArrow(lambda b: _batches(rows(b), schema, lambda r: len(r["payload"])), ARC_SCHEMA)


def record_id(archive: str, record: int) -> str:
    """The same id for the same place, so that a record converted twice keeps it."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{record}')}>"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def warc_record(row: dict) -> bytes:
    """One WARC record, without the last line feed; a revisit has the HTTP headers only."""
    d, revisit = row["date"], row["to_archive"] is not None
    lines = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(row["archive"], row["record"]),
        "WARC-Date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
        "WARC-Target-URI": row["url"],
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": f"sha1:{payload_digest(row['payload'])}",
        "WARC-Payload-Length": str(len(row["payload"])),
    }
    if revisit:
        lines |= {"WARC-Refers-To": record_id(row["to_archive"], row["to_record"]),
                  "WARC-Profile": "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"}
    block = row["headers"] + b"\r\n\r\n" + (b"" if revisit else row["payload"])
    lines |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in lines.items())
    return b"WARC/1.0\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r"


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, min_bytes: int = 0) -> None:
    """Writes all ARC archives under ``arc_path`` as gzipped WARC files in ``warc_path``.

    Payloads below ``min_bytes`` always stay. Of equal numbers the last record keeps the payload.
    """
    records = read_arc(spark, arc_path)
    size = F.octet_length("payload")
    facts = stored(records.select("archive", "record", "number", size.alias("size"), F.sha1("payload").alias("digest")), "captures")
    kept = facts.where(F.col("size") >= min_bytes).groupBy("digest", "size").agg(
        F.max(F.struct("number", "archive", "record")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    revisits = stored(facts.join(kept, ["digest", "size"]).where("archive != kept.archive or record != kept.record").select(
        "archive", "record", F.col("kept.archive").alias("to_archive"), F.col("kept.record").alias("to_record")), "revisits")
    if revisits.count() <= BROADCAST_ROWS:
        revisits = F.broadcast(revisits)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([warc_record(r) for r in batch.to_pylist()], pa.binary())], ["record"])

    # The text writer adds the line feed that ends a record, and leaves all other bytes as they are.
    written = records.join(revisits, ["archive", "record"], "left").mapInArrow(write, "record binary")
    written.select(F.col("record").cast("string")).write.option("compression", "gzip").text(warc_path)


def read_warc_file(content: bytes) -> Iterator[dict]:
    """The records of one WARC file; ``bytes`` and ``digest`` are those of the full payload."""
    file = _unpacked(content)
    while line := file.readline():
        if not line.strip():
            continue
        head = {}
        while (line := file.readline().rstrip(b"\r\n")):
            key, _, value = line.decode("utf-8", "replace").partition(": ")
            head[key] = value
        headers, _, payload = file.read(int(head["Content-Length"])).partition(b"\r\n\r\n")
        revisit = head["WARC-Type"] == "revisit"
        yield {"id": head["WARC-Record-ID"], "type": head["WARC-Type"], "refers_to": head.get("WARC-Refers-To"),
               "url": head["WARC-Target-URI"], "number": _number(headers),
               "bytes": int(head["WARC-Payload-Length"]) if revisit else len(payload),
               "digest": head["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload)}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all WARC files under ``path``, without payloads."""
    columns = ["id", "type", "refers_to", "url", "number", "bytes", "digest"]
    schema = pa.schema([(c, pa.int64() if c in ("number", "bytes") else pa.string()) for c in columns])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for content in batch["content"]:
                yield from read_warc_file(content.as_py())

    return _files(spark, path).mapInArrow(lambda b: _batches(rows(b), schema, lambda r: 500),
                                          ", ".join(f"{c} {'long' if c in ('number', 'bytes') else 'string'}" for c in columns))


def capture_report(spark: SparkSession, warc_path: str) -> DataFrame:
    """Each capture's payload size, digest and type, and the number of the one it revisits."""
    records = stored(read_warc(spark, warc_path), "records")
    responses = records.where("type = 'response'").select(F.col("id").alias("refers_to"), F.col("number").alias("target"))
    return records.join(responses, "refers_to", "left").select(
        F.col("number").alias("page_id"), F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("target").alias("refers_to"))
