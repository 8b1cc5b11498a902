"""Web archives of pages, with each repeated payload stored once and every record in reach of one seek.

Records are written in the WARC format. Consecutive records form a frame that
is compressed by itself (Zstandard), and a table at the end of each archive,
which decoders skip, lists the sizes of its frames. The index maps a record's
identifier to its archive, frame and offset within the frame, so a reader
fetches and decompresses a single frame for it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargobay.llm.joins import join_groups
from cargobay.llm.store import stored
from cargobay.session import UTC, run_folder, ship_package
from cargobay.sources.storage import resolve_path, write_bytes

FRAME_BYTES, ARCHIVE_BYTES = 1 << 20, 1 << 30
# Numbers of the seekable format: a skippable frame, and the end of its table.
SKIPPABLE, SEEK_TABLE = 0x184D2A5E, 0x8F92EAB1
RECORD_NAME = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def mark_revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html", url_col: str = "url",
                  min_bytes: int = 1000) -> DataFrame:
    """Rows ``(id, url, payload, digest, refers_to, revisit)``, one per page.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest id keeps its payload and the others refer to it. Rows that
    repeat the largest id keep theirs too, as do rows without an id where no
    row of the group has one. Null payloads are empty.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    large = rows.where(F.octet_length("payload") >= min_bytes)
    groups = large.groupBy("digest").agg(F.max("id").alias("kept"), F.count("*").alias("n")).where("n > 1")
    found = join_groups(rows, stored(groups, "repeated-payloads"), "digest", "n")
    revisit = F.col("kept").isNotNull() & ~F.col("id").eqNullSafe(F.col("kept"))
    return found.select("id", "url", "payload", "digest", F.when(revisit, F.col("kept")).alias("refers_to"), revisit.alias("revisit"))


def _record_name(number: int | None) -> str:
    return f"<{RECORD_NAME}{'' if number is None else number}>"


def _headers(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]).encode()


def warc_record(number: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool,
                date: str) -> bytes:
    """One ``response`` or ``revisit`` record. Blanks and control letters of the address are percent-encoded."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if revisit else http + payload
    return _headers("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_name(number),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f-\xa0]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or "about:blank"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": _record_name(refers_to) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }) + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(record: bytes) -> dict:
    """What ``warc_record`` wrote; the payload of a response must match its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")

    def number(name: str) -> int | None:
        digits = fields.get(name, "").removeprefix(f"<{RECORD_NAME}").removesuffix(">")
        return int(digits) if digits else None
    return {"id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
            "url": fields["WARC-Target-URI"], "payload_digest": digest, "payload_bytes": int(_fields(http)["Content-Length"]),
            "payload": None if revisit else payload}


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The table of (compressed, decompressed) frame sizes, as a frame that decoders skip."""
    entries = b"".join(struct.pack("<II", *x) for x in sizes) + struct.pack("<IBI", len(sizes), 0, SEEK_TABLE)
    return struct.pack("<II", SKIPPABLE, len(entries)) + entries


@lru_cache(maxsize=64)
def frame_places(archive: str) -> list[tuple[int, int]]:
    """Begin and compressed size of each frame, from the table at the archive's end."""
    filesystem, inner = resolve_path(archive)
    with filesystem.open_input_file(inner) as file:
        size = file.size()
        file.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEK_TABLE:
            raise ValueError(f"{archive} has no table of frames")
        file.seek(size - 9 - 8 * count)
        sizes = [x for x, _ in struct.iter_unpack("<II", file.read(8 * count))]
    places, at = [], 0
    for x in sizes:
        places.append((at, x))
        at += x
    return places


def read_frame(archive: str, frame: int) -> bytes:
    """One frame of an archive, without reading any other."""
    at, size = frame_places(archive)[frame]
    filesystem, inner = resolve_path(archive)
    with filesystem.open_input_file(inner) as file:
        file.seek(at)
        return zstandard.ZstdDecompressor().decompress(file.read(size))


def _frames(records: Iterable[tuple[int | None, bytes]], frame_bytes: int) -> Iterator[tuple[list, bytes]]:
    """Consecutive records as ``([(id, offset, length), ...], bytes)``; a longer record is a frame by itself."""
    held, names, size = [], [], 0
    for number, record in records:
        if held and size + len(record) > frame_bytes:
            yield names, b"".join(held)
            held, names, size = [], [], 0
        names.append((number, size, len(record)))
        held.append(record)
        size += len(record)
    if held:
        yield names, b"".join(held)


def write_archives(pages: DataFrame, folder: str, date: str | None = None, frame_bytes: int = FRAME_BYTES,
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write the rows of ``mark_revisits`` to archives below ``folder`` and return their stored index.

    Index rows are ``(id, archive, frame, offset, length)``; only archives
    named there are whole, as a repeated task writes new ones. ``date`` is the
    time of capture (ISO 8601), by default now. Without rows no archive is written.
    """
    ship_package(pages.sparkSession)
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (x.values() for batch in batches for start in range(0, batch.num_rows, 64) for x in batch.slice(start, 64).to_pylist())
        frames = _frames(((number, warc_record(number, *rest, date)) for number, *rest in rows), frame_bytes)
        packer = zstandard.ZstdCompressor()
        following = next(frames, None)
        while following:
            archive, sizes, index = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.zst", [], []

            def parts() -> Iterator[bytes]:
                nonlocal following
                written = 0
                while following and written < archive_bytes:
                    names, plain = following
                    index.extend((number, archive, len(sizes), offset, length) for number, offset, length in names)
                    packed = packer.compress(plain)
                    sizes.append((len(packed), len(plain)))
                    written += len(packed)
                    yield packed
                    following = next(frames, None)
                yield seek_table(sizes)
            write_bytes(archive, parts())
            kinds = (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*index), kinds)], ["id", "archive", "frame", "offset", "length"])

    return stored(pages.select("id", "url", "payload", "digest", "refers_to", "revisit").mapInArrow(
        run, "id long, archive string, frame int, offset long, length long"), "archive-index")


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that rows of an index point to, read from their archives frame by frame.

    Rows are ``(id, record_type, refers_to, url, payload_digest, payload_bytes,
    payload)``. Revisits have no payload of their own, but its size and digest.
    ``payloads=False`` leaves the last column null once it has been checked.
    """
    ship_package(index.sparkSession)
    frames = index.groupBy("archive", "frame").agg(F.collect_list(F.struct("offset", "length")).alias("records"))
    schema = pa.schema([("id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                plain = read_frame(row["archive"], row["frame"])
                found = [parse_record(plain[x["offset"]:x["offset"] + x["length"]]) for x in row["records"]]
                yield pa.RecordBatch.from_pylist(found if payloads else [x | {"payload": None} for x in found], schema)

    return frames.mapInArrow(run, "id long, record_type string, refers_to long, url string, payload_digest string, "
                                  "payload_bytes long, payload binary")


def archive_pages(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", payload_col: str = "html",
                  url_col: str = "url", min_bytes: int = 1000, **options) -> DataFrame:
    """Archive all pages and return the index of their records, for ``read_records``.

    Archives go to ``folder``, by default a new one in the shared folder. See
    ``mark_revisits`` for repeated payloads, and for null and repeated ids.
    Other columns are ignored; an empty table gives an empty index.
    """
    folder = folder or run_folder(pages.sparkSession, "archives")
    return write_archives(mark_revisits(pages, id_col, payload_col, url_col, min_bytes), folder, **options)
