"""Web archives: writing WARC files and reading records back whole.

Payloads are sent in chunked transfer framing, as servers do, and a long
record is cut into segments: its beginning, then continuation records that
name it as their origin.  Reading groups the segments of an origin, orders
them by number, checks the total length and takes the chunks apart.  Equal
payloads are stored once; the other records revisit the one that has it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.sources.scratch import stored
from screenwise.session import new_run_dir

END = b"\r\n\r\n"
CHUNK_BYTES = 1 << 14
#: Bytes of a record's block up to which it stays whole, and records per file: together they
#: bound what a reading task holds.
SEGMENT_BYTES = 1 << 17
FILE_RECORDS = 1000


def _headers(fields: dict) -> bytes:
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None)]).encode()


def _name(number: int) -> str:
    return f"<urn:page:{number}>"


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    cuts = range(0, len(payload), CHUNK_BYTES)
    parts = [payload[a:a + CHUNK_BYTES] for a in cuts]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; raises ValueError when it is broken off."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        if len(body) < end + 2 + size:
            raise ValueError("a chunk is cut off")
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def records(number: int, uri: str | None, payload: bytes, refers_to: int | None) -> Iterator[bytes]:
    """The records of one page, without the blank lines that end each."""
    uri = re.sub(r"\s+", "%20", uri) if uri else None
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _name(number),
              "WARC-Target-URI": uri, "WARC-Payload-Digest": "sha1:" + base64.b32encode(
                  hashlib.sha1(payload).digest()).decode(),
              "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        block = b"HTTP/1.1 200 OK\r\nContent-Length: %d" % len(payload) + END
        fields |= {"WARC-Refers-To": _name(refers_to),
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    else:
        block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked" + END + chunked(payload)
    cuts = range(0, len(block), SEGMENT_BYTES)
    for k, begin in enumerate(cuts, 1):
        part = block[begin:begin + SEGMENT_BYTES]
        if len(cuts) > 1:
            if k > 1:
                fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{number}:{k}>",
                          "WARC-Segment-Origin-ID": _name(number)}
            fields["WARC-Segment-Number"] = k
            if k == len(cuts):
                fields["WARC-Segment-Total-Length"] = len(block)
        yield _headers(fields | {"Content-Length": len(part)}) + END + part


def write_archive(pages: DataFrame, least_bytes: int = 0) -> str:
    """Write ``pages`` (``page_id``, ``url``, binary ``payload``) to a new shared folder and return it.

    Of equal payloads of at least ``least_bytes`` the page with the largest id
    keeps the payload.  A null payload is empty, a null address is left out.
    Repeated rows give repeated records; further columns are ignored, and an
    empty table gives an archive without records.
    """
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    sums = stored(pages.select("page_id", F.sha1("payload").alias("digest"),
                               F.length("payload").alias("size")), "digests").where(F.col("size") >= least_bytes)
    holders = stored(sums.groupBy("digest", "size").agg(F.max("page_id").alias("holder")), "holders")
    revisits = sums.join(holders, ["digest", "size"]).where("page_id <> holder").select("page_id", "holder")
    roles = pages.join(stored(revisits.distinct(), "revisits"), "page_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                out = [r for p in batch.slice(row, 256).to_pylist()
                       for r in records(p["page_id"], p["url"], p["payload"], p["holder"])]
                yield pa.record_batch([pa.array(out, pa.binary())], names=["record"])

    path = f"{new_run_dir(spark, 'llm')}/archive"
    made = roles.select("page_id", "url", "payload", "holder").mapInArrow(run, "record binary")
    # A record ends with two line ends, so it is a "line" of the text writer with that separator.
    made.select(F.col("record").cast("string")).write.options(
        lineSep=END.decode(), compression="gzip", maxRecordsPerFile=FILE_RECORDS).text(path)
    return path


def parsed(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields (names in lower case) and the block of each record of a file."""
    at = 0
    while at < len(content):
        end = content.index(END, at)
        lines = content[at:end].decode("utf-8").split("\r\n")[1:]
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        begin, size = end + 4, int(fields["content-length"])
        yield fields, content[begin:begin + size]
        at = begin + size + 4


def payload_of(block: bytes) -> tuple[int, bytes]:
    """Length of the payload of an HTTP response, and the payload as far as the block has it."""
    head, _, body = block.partition(END)
    fields = dict(re.findall(rb"(?m)^([\w-]+):[ \t]*(.*?)\r?$", head.lower()))
    if fields.get(b"transfer-encoding") == b"chunked":
        body = unchunked(body)
        return len(body), body
    return int(fields.get(b"content-length", len(body))), body


RECORD = ("record_id string, record_type string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary, complete boolean")
SEGMENT = ", origin string, segment int, total long"


def _row(fields: dict[str, str], block: bytes, with_payload: bool, whole: bool = True) -> dict:
    """A result row; a block that is broken, or differs from its digest, is not ``complete``."""
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    kind = fields["warc-type"]
    try:
        size, payload = payload_of(block)
        held = kind == "revisit" or digest in (None, base64.b32encode(hashlib.sha1(payload).digest()).decode())
    except ValueError:
        size, payload, held = None, b"", False
    return {"record_id": fields["warc-record-id"], "record_type": kind,
            "refers_to": fields.get("warc-refers-to"), "payload_digest": digest, "payload_bytes": size,
            "payload": payload if with_payload and kind != "revisit" else None, "complete": whole and held}


def read_archive(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the gzip files in ``path``, continuation records put back together.

    ``complete`` is false where segments are missing or a length or digest
    does not fit; such records keep their row.  Only records of HTTP responses
    and their revisits are returned.
    """
    names = [f.split()[0] for f in (RECORD + SEGMENT).split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                           ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
                           ("complete", pa.bool_()), ("origin", pa.string()), ("segment", pa.int32()),
                           ("total", pa.int64())])
        for batch in batches:
            for file in batch.column(0):
                rows = []
                for fields, block in parsed(gzip.decompress(file.as_py())):
                    if fields["warc-type"] not in ("response", "revisit", "continuation"):
                        continue
                    if "warc-segment-number" in fields:
                        total = fields.get("warc-segment-total-length")
                        rows.append({
                            "record_id": fields["warc-record-id"], "record_type": fields["warc-type"],
                            "refers_to": fields.get("warc-refers-to"), "payload": block,
                            "payload_digest": fields.get("warc-payload-digest"),
                            "origin": fields.get("warc-segment-origin-id", fields["warc-record-id"]),
                            "segment": int(fields["warc-segment-number"]), "total": total and int(total)})
                    else:
                        rows.append(_row(fields, block, with_payload))
                yield pa.RecordBatch.from_pylist(rows, schema=shape)

    def join_segments(group: pa.Table) -> pa.Table:
        rows = group.sort_by("segment").to_pylist()
        copies = sum(r["segment"] == rows[0]["segment"] for r in rows)  # a page's equal rows
        return pa.Table.from_pylist([joined(rows[k::copies]) for k in range(copies)], schema=pa.schema(
            [f for f in group.schema if f.name in names[:7]]))

    def joined(rows: list[dict]) -> dict:
        first, last = rows[0], rows[-1]
        block = b"".join(r["payload"] for r in rows)
        whole = [r["segment"] for r in rows] == list(range(1, len(rows) + 1)) and last["total"] == len(block)
        fields = {"warc-type": first["record_type"], "warc-record-id": first["origin"],
                  "warc-payload-digest": first["payload_digest"] or "", "warc-refers-to": first["refers_to"]}
        return _row(fields, block, with_payload, whole)

    files = spark.read.format("binaryFile").load(path).select("content")
    rows = stored(files.mapInArrow(read, RECORD + SEGMENT), "records")
    parts = rows.where("segment IS NOT NULL").groupBy("origin").applyInArrow(join_segments, RECORD)
    return rows.where("segment IS NULL").select(*names[:7]).unionByName(parts)
