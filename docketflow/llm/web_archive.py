"""Web archives: WARC records in Zstandard files with a shared dictionary.

An archive begins with a skippable frame that holds its dictionary, followed by
one frame per record. Spark's own text writer writes the files, so they appear
only once complete, in any store that Spark can write to: each frame is a "line",
and the line separator is an empty skippable frame, which every decoder ignores.
Pages whose payload another page already has become revisit records.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.session import fresh_dir
from docketflow.sources.tables import table_path

MIN_SHARED_BYTES = 100
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 2 << 20
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
DICTIONARY_FRAME = 0x184D2A5D
SEPARATOR = struct.pack("<II", SKIPPABLE[0], 0).decode("ascii")
ID_PREFIX = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS = "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string, payload binary, problem string"


def _record(page: dict, date: str) -> bytes:
    """One WARC record. A revisit has the page's HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + page["payload"]
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{ID_PREFIX}{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
    }
    if revisit:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<{ID_PREFIX}{page['refers_to']}>"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from an archive's first records, or None if they are too few to learn from."""
    sample, size = [], 0
    for record in records:
        if size < SAMPLE_BYTES:
            sample.append(record[: SAMPLE_BYTES // 16])
            size += len(sample[-1])
    if len(sample) < 16 or size < 8 * DICTIONARY_BYTES:
        return None
    return zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=256, d=8)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) into a new folder, one archive per task.

    The payload is the page's text in UTF-8, empty for a null. Of pages with equal
    payloads of at least 100 bytes, the one with the smallest ``page_id`` is a
    response and the others are revisits that refer to it; repeated rows of that page
    are responses too, and so are rows without a ``page_id``.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload"))
    # Grouped by one column more than the join uses: the join then shuffles both sides
    # itself, and adaptive execution can split a payload that very many pages share.
    first = pages.where(F.col("size") >= MIN_SHARED_BYTES).groupBy("digest", "size").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    first = first.where("n > 1").select("digest", "first")
    told = pages.join(first, "digest", "left").withColumn("refers_to", F.when(F.col("page_id") > F.col("first"), F.col("first")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = None
        for batch in batches:
            records = [_record(page, date) for page in batch.to_pylist()]
            made = []
            if compressor is None and records:
                dictionary = _dictionary(records)
                if dictionary:
                    made.append(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary.as_bytes())
                    dictionary.precompute_compress(level=3)
                compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
            made += [compressor.compress(record) for record in records]
            yield pa.record_batch({"frame": pa.array(made, pa.binary())})

    columns = told.select("page_id", "url", "payload", "digest", "refers_to")
    columns.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", 0).text(folder)


def _frames(data: memoryview) -> Iterator[bytes]:
    """The content of each frame of an archive, with the dictionary of its leading frame."""
    decompressor, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        if len(data) - at < 8:
            raise ValueError("the archive ends inside a frame")
        magic, size = struct.unpack("<II", data[at : at + 8])
        if magic in SKIPPABLE:
            if magic == DICTIONARY_FRAME and at == 0:
                content = bytes(data[8 : 8 + size])
                if content[:4] == zstandard.FRAME_HEADER:
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise ValueError("the archive ends inside a frame")
            piece = data[at : at + (16 << 10)]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def _parse(record: bytes) -> dict:
    """The fields of a record; ``problem`` says what is wrong with it, if anything."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    missing = [k for k in ("warc-type", "warc-record-id", "warc-date") if not fields.get(k)]
    row = {
        "record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": fields.get("warc-type"), "url": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": fields.get("warc-payload-digest", "").partition(":")[2] or None,
    }
    if not found or not version.startswith("WARC/1."):
        return row | {"problem": "not a WARC record"}
    if missing:
        return row | {"problem": f"without {', '.join(missing)}"}
    if not length.isdecimal() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return row | {"problem": "its length differs from Content-Length"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    sizes = [x.partition(b":")[2].strip() for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    row["payload_bytes"] = int(sizes[0]) if sizes and sizes[0].isdigit() else len(payload)
    if row["record_type"] == "response":
        row["payload"] = payload
        if row["payload_bytes"] != len(payload):
            return row | {"problem": "its payload has another length than its HTTP header says"}
        if row["payload_digest"] and hashlib.sha256(payload).hexdigest() != row["payload_digest"]:
            return row | {"problem": "its payload has another digest"}
    return row


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in a folder.

    Returns ``record_id``, ``record_type``, ``url``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` of the full payload, the ``payload``
    itself (null for revisits), and ``problem``: null, or what is wrong with the
    record. An archive that breaks off gives one last row that says so.
    """
    schema = pa.schema([(x.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[x.split()[1]]) for x in _FIELDS.split(", ")])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                try:
                    for record in _frames(memoryview(content.as_buffer())):
                        rows.append(_parse(record))
                        size += len(record)
                        if size > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                except (ValueError, zstandard.ZstdError) as error:
                    rows.append({"problem": str(error)})
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(decode, _FIELDS)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and list their records by page."""
    archives = fresh_dir(spark, "archives")
    write_archives(spark.read.parquet(table_path(folder, "pages")), archives)
    page = lambda name: F.expr(f"try_cast(substring({name}, {len(ID_PREFIX) + 1}) as long)")
    return read_archives(spark, archives).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "problem"
    )
