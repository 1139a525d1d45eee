"""Web archives: WARC records in Zstandard frames behind a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; every
record after it is a frame of its own, so a reader can start at any record.
Pages whose payload another page already holds are written as revisits.

Tasks write archives into a shared folder and return one manifest row for each
finished archive.  Readers open only archives in the manifest, so files left
by a lost or repeated task are never read.

Defined results: a null page is an empty payload; a null url leaves the target
URI out; equal rows give equal records; a damaged record is returned with its
``problem`` named.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mawsim.session import checkpoint_root

DICTIONARY_MAGIC = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "archive string, records long, bytes long"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
          "payload binary, problem string")


def _filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri if ":" in uri else f"file://{uri}"))


def _record(page: dict, date: str) -> bytes:
    """One WARC record: HTTP headers, and the payload unless the page is a revisit."""
    payload, revisit = page["payload"], page["refers_to"] is not None
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": date, "WARC-Target-URI": page["url"] and re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": f"<urn:page:{page['refers_to']}>" if revisit else None,
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes], size: int = 32 << 10, sample: int = 1 << 20) -> bytes:
    """A dictionary trained on the archive's first records, or their plain start where these are too few."""
    chosen, used = [], 0
    for r in records:
        if used >= sample:
            break
        chosen.append(r[:64 << 10])
        used += len(chosen[-1])
    try:
        return zstandard.train_dictionary(size, chosen).as_bytes()
    except zstandard.ZstdError:
        return b"".join(chosen)[:size]


def write_archive(path: str, records: list[bytes]) -> int:
    """Write one archive; returns its size."""
    dictionary = _dictionary(records)
    coder = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
    system, place = _filesystem(path)
    system.create_dir(place.rsplit("/", 1)[0], recursive=True)
    packed = zstandard.ZstdCompressor(level=9).compress(dictionary)
    # The stream must not compress by itself, as it would for this file name.
    with system.open_output_stream(place, compression=None) as out:
        out.write(struct.pack("<II", DICTIONARY_MAGIC, len(packed)) + packed)
        for record in records:
            out.write(coder.compress(record))
        return out.tell()


def frames(data: bytes, step: int = 1 << 14) -> Iterator[bytes]:
    """The records of an archive, one Zstandard frame each, decoded with the dictionary in its first frame."""
    view, at, decoder = memoryview(data), 0, zstandard.ZstdDecompressor()
    if len(data) >= 8 and struct.unpack_from("<I", data)[0] == DICTIONARY_MAGIC:
        at = 8 + struct.unpack_from("<I", data, 4)[0]
        dictionary = bytes(view[8:at])
        if dictionary.startswith(ZSTD_MAGIC):
            dictionary = decoder.decompress(dictionary)
        decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    while at < len(data):
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            chunk = view[at:at + step]
            if not chunk:
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(chunk))
            at += len(chunk) - (len(frame.unused_data) if frame.eof else 0)
        yield b"".join(parts)


def _headers(block: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in block.decode().split("\r\n")[1:])}


def parse(record: bytes) -> dict:
    """The fields of a record; ``problem`` names the first thing wrong with it."""
    out = dict.fromkeys(["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload", "problem"])
    head, split, rest = record.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/1.") or not split:
        return out | {"problem": "no WARC header"}
    fields = _headers(head)
    number = lambda value: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", value or "")) else None
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    out |= {"page_id": number(fields.get("warc-record-id")), "url": fields.get("warc-target-uri"),
            "record_type": fields.get("warc-type"), "refers_to": number(fields.get("warc-refers-to"))}
    length = fields.get("content-length", "")
    if not length.isdigit() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return out | {"problem": "wrong content length"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = _headers(http).get("content-length", "")
    if not size.isdigit() or len(digest) != 32:
        return out | {"problem": "no payload length or digest"}
    out |= {"payload_bytes": int(size), "payload_digest": base64.b32decode(digest).hex()}
    if out["record_type"] == "response":
        if len(payload) != int(size):
            return out | {"problem": "wrong payload length"}
        if hashlib.sha1(payload).hexdigest() != out["payload_digest"]:
            return out | {"problem": "wrong payload digest"}
        out["payload"] = payload
    return out


def mark_revisits(pages: DataFrame, least_bytes: int = 1000, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Adds ``digest`` and ``refers_to``: the largest page id with the same payload, null for that page itself."""
    payload = F.coalesce(F.col(html_col), F.lit(""))
    pages = pages.drop("digest", "refers_to").withColumn("digest", F.sha1(payload))
    copies = (pages.filter(F.octet_length(payload) >= least_bytes).groupBy("digest")
              .agg(F.max(id_col).alias("refers_to"), F.count("*").alias("__n")).filter("__n > 1").drop("__n"))
    first = F.col(id_col).eqNullSafe(F.col("refers_to"))
    return pages.join(copies, "digest", "left").withColumn("refers_to", F.when(~first, F.col("refers_to")))


def write_archives(pages: DataFrame, folder: str, date: str, archive_bytes: int = 32 << 20, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write one record per page into archives under ``folder``; returns the manifest of finished archives."""
    checkpoint_root(pages.sparkSession)
    marked = mark_revisits(pages, id_col=id_col, html_col=html_col).select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), "digest", "refers_to",
        F.encode(F.coalesce(html_col, F.lit("")), "UTF-8").alias("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0

        def finish() -> pa.RecordBatch:
            path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.zst"
            return pa.RecordBatch.from_pylist([{"archive": path, "records": len(records), "bytes": write_archive(path, records)}])

        for batch in batches:
            for i in range(batch.num_rows):
                records.append(_record(batch.slice(i, 1).to_pylist()[0], date))
                size += len(records[-1])
                if size >= archive_bytes:
                    yield finish()
                    records, size = [], 0
        if records:
            yield finish()

    # The manifest is stored before anyone reads it: computing it again would write other archives.
    return marked.mapInArrow(write, MANIFEST).checkpoint()


def read_archives(manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in the manifest (see ``RECORD``)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                system, place = _filesystem(path)
                with system.open_input_stream(place, compression=None) as f:
                    data = f.read()
                rows, size = [], 0
                for record in frames(data):
                    rows.append(parse(record) | ({} if payloads else {"payload": None}))
                    size += len(record)
                    if size >= 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, KIND)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, KIND)

    spread = manifest.select("archive").repartition(manifest.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(read, RECORD)


KIND = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                  ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
                  ("problem", pa.string())])
