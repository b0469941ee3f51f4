"""WARC archives of web pages: writing, reading, and replacing repeated payloads by revisit records.

Archives are gzip files with one member per record, as web archives usually are.
Spark's own writer and reader move the bytes, so any storage that Spark reaches
will do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from starhouse.session import checkpoint_dir, reliable_checkpoint

#: A task starts a new archive after so many compressed bytes; a reader holds one archive at a time.
ARCHIVE_BYTES = 32_000_000
_BATCH_BYTES = 4_000_000
#: Compressed bytes looked at in one step; what lies beyond a record's end is read again.
_FEED_BYTES = 2048
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Two line ends close a record; they are a gzip member of their own and the separator of Spark's writer.
_RECORD_END = gzip.compress(b"\r\n\r\n", mtime=0).decode("latin-1")
RECORD = ("record_id string, record_type string, page_id long, target_uri string, warc_date string, payload_digest string, "
          "refers_to string, refers_to_page long, payload_bytes long, payload binary")
_FIELDS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "page_id": "Page-ID", "target_uri": "WARC-Target-URI",
           "warc_date": "WARC-Date", "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To",
           "refers_to_page": "Refers-To-Page-ID"}


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record: dict) -> bytes:
    """Header and block of one record, with a fresh header. A revisit has no payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http + (record["payload"] or b"" if record["record_type"] == "response" else b"")
    values = record | {"payload_digest": "sha1:" + record["payload_digest"]}
    head = [b"WARC/1.1"]
    for name, field in _FIELDS.items():
        if values[name] is not None:
            value = " ".join(str(values[name]).splitlines()) if name == "target_uri" else str(values[name])
            head.append(f"{field}: {value}".encode())
    if record["record_type"] == "revisit":
        head.append(b"WARC-Profile: " + _PROFILE.encode())
    head += [b"Content-Type: application/http; msgtype=response", b"Content-Length: %d" % len(block)]
    return b"\r\n".join(head) + b"\r\n\r\n" + block


def parse_record(data: bytes) -> dict:
    """The inverse of format_record. payload_bytes and the digest of a response are taken from its payload."""
    head, _, block = data.partition(b"\r\n\r\n")
    found = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    record = {name: found.get(field) for name, field in _FIELDS.items()}
    for name in ("page_id", "refers_to_page"):
        record[name] = None if record[name] is None else int(record[name])
    payload = block[:int(found["Content-Length"])].partition(b"\r\n\r\n")[2]
    record["payload_digest"] = record["payload_digest"].removeprefix("sha1:")
    if record["record_type"] == "response":
        if payload_digest(payload) != record["payload_digest"]:
            raise ValueError(f"the payload of {record['record_id']} does not have the digest in its header")
        record |= {"payload": payload, "payload_bytes": len(payload)}
    else:
        record |= {"payload": None, "payload_bytes": None}
    return record


def write_archives(records: DataFrame, path: str) -> None:
    """Write rows of page_id, target_uri, payload and, for rewritten records, the other columns of RECORD.

    Records without record_id are new: they become responses with a fresh id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                out, volumes = [], []
                for record in batch.slice(at, 500).to_pylist():
                    if record["record_id"] is None:
                        payload = record["payload"] or b""
                        record |= {"record_id": f"<urn:uuid:{uuid.uuid4()}>", "record_type": "response", "payload": payload,
                                   "payload_digest": payload_digest(payload)}
                    out.append(gzip.compress(format_record(record), 3, mtime=0))
                    volumes.append(written // ARCHIVE_BYTES)
                    written += len(out[-1])
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary()), pa.array(volumes, pa.int32())], ["member", "volume"])

    wanted = [f.split()[0] for f in RECORD.split(", ")]
    full = records.select(*[F.col(c) if c in records.columns else F.lit(None).cast(t).alias(c)
                            for c, t in (f.split() for f in RECORD.split(", ")) if c in wanted])
    (full.mapInArrow(run, "member binary, volume int").select(F.col("member").cast("string").alias("value"), "volume")
     .write.option("encoding", "ISO-8859-1").option("lineSep", _RECORD_END).partitionBy("volume").text(path))


def _members(data: memoryview) -> Iterator[bytes]:
    at = 0
    while at < len(data):
        stream, parts = zlib.decompressobj(wbits=31), []
        while not stream.eof:
            if at >= len(data):
                raise ValueError("an archive ends inside a record")
            parts.append(stream.decompress(data[at:at + _FEED_BYTES]))
            at = min(at + _FEED_BYTES, len(data)) - len(stream.unused_data)
        yield b"".join(parts)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records below ``path``, as RECORD. Without ``payloads`` that column is null; digests are checked anyway."""
    fields = [f.split() for f in RECORD.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(c, kinds[t]) for c, t in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                held, size = [], 0
                for member in _members(memoryview(archive.as_buffer())):
                    if member == b"\r\n\r\n":
                        continue
                    record = parse_record(member)
                    size += len(member)
                    held.append(record if payloads else record | {"payload": None})
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
            .mapInArrow(run, RECORD))


def deduplicate_archives(spark: SparkSession, source: str, target: str, min_bytes: int = 0) -> None:
    """Copy the archives below ``source`` to ``target`` with every repeated payload stored once.

    Only headers are shuffled by payload digest. Of responses with equal payloads of
    at least ``min_bytes``, the one with the smallest page_id (then record id; a null
    page_id comes last) stays a response. The others become revisit records with
    fresh headers that refer to it. Revisits in the source are pointed at that
    response too. Shorter payloads stay as they are.
    """
    heads = read_archives(spark, source, payloads=False).drop("payload")
    order = F.struct(F.col("page_id").isNull().alias("unnumbered"), "page_id", "record_id")
    originals = (heads.filter((F.col("record_type") == "response") & (F.col("payload_bytes") >= min_bytes))
                 .groupBy("payload_digest").agg(F.min(order).alias("original")))
    decided = f"{checkpoint_dir(spark)}/revisits-{uuid.uuid4().hex}"
    (heads.join(originals, "payload_digest").filter("record_id != original.record_id")
     .filter((F.col("record_type") == "revisit") | (F.col("payload_bytes") >= min_bytes))
     .select("record_id", "original").write.parquet(decided))
    # Stored, their size is known: Spark broadcasts a few revisits and shuffles the records only for many.
    revisits = spark.read.parquet(decided)
    records = read_archives(spark, source).drop("refers_to", "refers_to_page")
    repeated = F.col("original").isNotNull()
    rewritten = (records.join(revisits, "record_id", "left")
                 .withColumn("record_type", F.when(repeated, "revisit").otherwise(F.col("record_type")))
                 .withColumn("refers_to", F.col("original.record_id")).withColumn("refers_to_page", F.col("original.page_id"))
                 .withColumn("payload", F.when(~repeated, F.col("payload"))))
    write_archives(rewritten, target)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Records without payload column, each revisit with the payload size of the response it refers to."""
    heads = reliable_checkpoint(records.drop("payload"))
    sizes = heads.filter("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("original_bytes"))
    return (heads.join(sizes, "refers_to", "left")
            .withColumn("payload_bytes", F.coalesce("payload_bytes", "original_bytes")).drop("original_bytes"))
