"""Convert ARC archives, the forerunner of WARC, to WARC files, and read WARC files back.

An ARC file is a run of records: a line of fields, the last being the length of the
content that follows.  Which fields there are depends on the version, which the file's
first record states.  WARC wants more: an identifier, a time stamp, a type and digests
are made from what the ARC record holds, the same on every run.  Content that
several records share is stored once; the others become revisits of it.

Archives are read whole, one per row, so they should stay well below a worker's memory;
those written here hold at most RECORDS_PER_FILE records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushtrail.llm.common import written
from pushtrail.operators.joins import join_groups

#: Fields of a record line by version, in order.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "mime", "length"),
    b"2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
RECORDS_PER_FILE = 2_000
#: How archives are packed.  The usual level takes several times as long for files that are little smaller.
PACKING = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
HEADER_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = (
    "record_id string, type string, url string, date string, ip string, mime string, "
    "header binary, payload binary, payload_bytes long, payload_digest string"
)
STORED = (
    "record_id string, type string, url string, date string, refers_to string, payload_digest string, "
    "header binary, payload binary"
)


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def arc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an ARC file, packed or not: their fields and their content.

    The first record's content states the version.  A url may hold spaces, so a line is
    split from its end.  Raises ValueError for a line without a valid length or a file
    that ends within a record.
    """
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at, names = 0, ARC_FIELDS[b"1"]
    while at < len(data):
        if data[at : at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        end = data.find(b"\n", at)
        line = data[at : end if end >= 0 else len(data)].rstrip(b"\r")
        if line.startswith(b"filedesc:"):
            names = ARC_FIELDS[b"1"]  # the line that describes the file is short in either version
            length = line.rsplit(b" ", 1)[-1]
            version = data[end + 1 : end + 1 + int(length)].split(b" ", 1)[0]
            if len(line.split(b" ")) >= len(ARC_FIELDS[b"2"]):
                names = ARC_FIELDS[b"2"]
        values = line.rsplit(b" ", len(names) - 1)
        if len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"not an ARC record line: {line[:200]!r}")
        start, length = end + 1, int(values[-1])
        if end < 0 or start + length > len(data):
            raise ValueError(f"the archive ends within the record of {values[0][:200]!r}")
        yield {n: v.decode("utf-8", "replace") for n, v in zip(names, values, strict=True)}, data[start : start + length]
        if line.startswith(b"filedesc:"):
            names = ARC_FIELDS.get(version, ARC_FIELDS[b"1"])
        at = start + length


def _converted(fields: dict[str, str], content: bytes, name: str, number: int) -> tuple:
    """What WARC states about an ARC record."""
    url, when = fields["url"], fields["date"].ljust(14, "0")
    identity = hashlib.sha1(f"{name}|{number}|{url}|{when}".encode()).digest()[:16]
    date = f"{when[:4]}-{when[4:6]}-{when[6:8]}T{when[8:10]}:{when[10:12]}:{when[12:14]}Z"
    header, payload, kind = b"", content, "resource"
    if url.startswith("filedesc:"):
        kind = "warcinfo"
    elif url.startswith(("http:", "https:")) and content.startswith(b"HTTP/") and HEADER_END in content:
        header, _, payload = content.partition(HEADER_END)
        header, kind = header + HEADER_END, "response"
    record_id = f"<urn:uuid:{uuid.UUID(bytes=identity, version=5)}>"
    return record_id, kind, url, date, fields["ip"], fields["mime"], header, payload, len(payload), digest(payload)


def _batches(rows: Iterator[tuple], schema: str, size: int = 200) -> Iterator[pa.RecordBatch]:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    names = [column.split() for column in schema.split(", ")]

    def batch(held: list[tuple]) -> pa.RecordBatch:
        columns = zip(*held, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, (_, t) in zip(columns, names, strict=True)], [n for n, _ in names])

    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield batch(held)
            held = []
    if held:
        yield batch(held)


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files in a folder, as WARC describes them."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column(0), batch.column(1), strict=True):
                file = name.as_py().rsplit("/", 1)[-1]
                records = enumerate(arc_records(data.as_py()))
                yield from _batches((_converted(*record, file, n) for n, record in records), RECORDS)

    return _archives(spark, path).mapInArrow(parsed, RECORDS)


def with_revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add refers_to: of responses with equal payloads the latest stays, the others become revisits of it.

    Payloads of fewer than ``least_bytes`` bytes are always stored.  Captures of the same
    time are ordered by record id.
    """
    shared = (F.col("type") == "response") & (F.col("payload_bytes") >= least_bytes)
    # What is the same is decided without the payloads, which then meet the outcome once.
    captures = written(records.where(shared).select("record_id", "date", "payload_digest"), "captures")
    payloads = captures.groupBy("payload_digest").agg(
        F.count(F.lit(1)).alias("members"), F.max(F.struct("date", "record_id")).alias("latest")
    )
    repeated = written(payloads.where("members > 1"), "payloads")
    found = join_groups(captures, repeated, "payload_digest", "members", captures.count())
    revisits = found.where("record_id <> latest.record_id").select("record_id", "payload_digest", F.col("latest.record_id").alias("origin"))
    joined = records.join(written(revisits.distinct(), "revisits"), ["record_id", "payload_digest"], "left")
    return joined.select(*records.columns, F.when(shared, F.col("origin")).alias("refers_to"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as packed WARC 1.1 files; a record with ``refers_to`` is written as a revisit, without its payload."""

    def composed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def one(r: dict) -> tuple[bytes]:
            block = r["header"] + (b"" if r["refers_to"] else r["payload"])
            fields = {
                "WARC-Type": "revisit" if r["refers_to"] else r["type"], "WARC-Record-ID": r["record_id"],
                "WARC-Date": r["date"], "WARC-Target-URI": None if r["type"] == "warcinfo" else r["url"],
                "WARC-IP-Address": r["ip"], "WARC-Refers-To": r["refers_to"],
                "WARC-Profile": REVISIT_PROFILE if r["refers_to"] else None,
                "WARC-Payload-Digest": "sha1:" + r["payload_digest"], "WARC-Block-Digest": "sha1:" + digest(block),
                "Content-Type": "application/http; msgtype=response" if r["type"] == "response" else r["mime"],
                "Content-Length": str(len(block)),
            }
            lines = ["WARC/1.1", *[f"{name}: {value}" for name, value in fields.items() if value]]
            return ("\r\n".join(lines).encode() + HEADER_END + block,)

        for batch in batches:
            yield from _batches(map(one, batch.to_pylist()), "value binary")

    # A row ends with the two line breaks that end a WARC record.
    records.mapInArrow(composed, "value binary").select(F.col("value").cast("string")).write.option(
        "lineSep", HEADER_END.decode()
    ).option("maxRecordsPerFile", RECORDS_PER_FILE).options(**PACKING).text(path)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of a WARC file, packed or not: their header fields and their block."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = 0
    while at < len(data):
        end = data.index(HEADER_END, at)
        lines = data[at:end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        start, length = end + len(HEADER_END), int(fields["Content-Length"])
        yield fields, data[start : start + length]
        at = start + length + len(HEADER_END)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in a folder: what identifies them, their HTTP header and their payload."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(fields: dict[str, str], block: bytes) -> tuple:
            http = fields["Content-Type"].startswith("application/http")
            header, cut, payload = block.partition(HEADER_END) if http else (b"", b"", block)
            return (
                fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Target-URI"), fields["WARC-Date"],
                fields.get("WARC-Refers-To"), fields["WARC-Payload-Digest"].removeprefix("sha1:"), header + cut, payload,
            )

        for batch in batches:
            for data in batch.column(1):
                yield from _batches((row(*record) for record in warc_records(data.as_py())), STORED)

    return _archives(spark, path).mapInArrow(parsed, STORED)


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, least_bytes: int = 0) -> None:
    """Convert all ARC files of a folder to WARC files in another."""
    write_warc(with_revisits(read_arc(spark, arc_path), least_bytes), warc_path)


def describe_captures(records: DataFrame) -> DataFrame:
    """The captures of ``read_warc``: header, payload_bytes, payload_digest, record_type and the header of the record referred to.

    A revisit has no payload of its own, so its size is that of the response it refers to.
    """
    kept = records.where(F.col("type").isin("response", "revisit")).select(
        "type", "header", "payload_digest", F.octet_length("payload").cast("long").alias("stored_bytes"),
        F.coalesce("refers_to", "record_id").alias("origin"),
    )
    kept = written(kept, "captures")
    response = F.col("type") == "response"
    origins = kept.groupBy("origin").agg(
        F.count(F.lit(1)).alias("members"), F.max(F.when(response, F.col("stored_bytes"))).alias("payload_bytes"),
        F.max(F.when(response, F.col("header"))).alias("origin_header"),
    )
    return join_groups(kept, written(origins, "origins"), "origin", "members", kept.count()).select(
        "header", "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        F.when(~response, F.col("origin_header")).alias("refers_to_header"),
    )
