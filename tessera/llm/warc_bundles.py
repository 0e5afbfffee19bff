"""WARC records of web pages in seekable Zstandard bundles.

A bundle is a row of independent Zstandard frames, each with a group of records,
followed by a seek table in a skippable frame (sizes of all frames), so a plain
decompressor reads the whole bundle and a reader that wants one record opens one
frame. An index maps each record's identifier to its frame and its place in it.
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

from tessera.session import WorkTables

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_HEADER = re.compile(rb"([^:\r\n]+): ?([^\r\n]*)\r\n")
_PAGE = re.compile(r"<urn:page:(-?\d+):")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, digest: str) -> str:
    """Names a page with its payload, as an id can stand for several versions; a page without an id gets a name of its own."""
    return f"<{uuid.uuid4().urn}>" if page_id is None else f"<urn:page:{page_id}:{digest}>"


def _page_of(record: str | None) -> int | None:
    found = _PAGE.match(record or "")
    return int(found[1]) if found else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = "1970-01-01T00:00:00Z") -> tuple[str, bytes]:
    """Identifier and bytes of a response, or of a revisit without a body that names the record with the same payload.

    ``Payload-Length`` is an extension field; it keeps the size that a revisit's body would have.
    """
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    digest = payload_digest(payload)
    own_id = record_id(page_id, digest)
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", own_id), ("WARC-Date", date),
              ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha1:{digest}"), ("Payload-Length", len(payload))]
    if refers_to is not None:
        fields += [("WARC-Refers-To", record_id(refers_to, digest)), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
        payload = b""
    fields.append(("Content-Length", len(payload)))
    head = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return own_id, b"WARC/1.1\r\n" + head.encode() + b"\r\n" + payload + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Header fields, body, and where the next record starts."""
    if data[at : at + 10] != b"WARC/1.1\r\n":
        raise ValueError(f"no record at {at}")
    end = data.index(b"\r\n\r\n", at)
    fields = {k.decode(): v.decode() for k, v in _HEADER.findall(data[at + 10 : end + 2])}
    start = end + 4
    size = int(fields["Content-Length"])
    return fields, data[start : start + size], start + size + 4


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The footer: compressed and plain size of every frame."""
    body = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if re.match(r"\w+:/", path) else (fs.LocalFileSystem(), path)


def read_seek_table(f) -> list[tuple[int, int, int]]:
    """(offset, compressed size, plain size) of each frame of an open bundle."""
    size = f.size()
    n, _, magic = struct.unpack("<IBI", f.read_at(9, size - 9))
    if magic != _SEEKABLE:
        raise ValueError("no seek table")
    out, offset = [], 0
    for packed, plain in struct.iter_unpack("<II", f.read_at(8 * n, size - 9 - 8 * n)):
        out.append((offset, packed, plain))
        offset += packed
    return out


def read_record(path: str, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """One record by its place in the index; only its frame is read."""
    store, own = _store(path)
    with store.open_input_file(own) as f:
        at, packed, plain = read_seek_table(f)[frame]
        data = zstandard.ZstdDecompressor().decompress(f.read_at(packed, at), max_output_size=plain)
    return parse_record(data, offset)[:2]


def read_bundle(path: str, frames: slice = slice(None)) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """(frame, offset, fields, body) of every record in ``frames``, a frame at a time."""
    store, own = _store(path)
    with store.open_input_file(own) as f:
        for frame, (start, packed, plain) in list(enumerate(read_seek_table(f)))[frames]:
            data, at = zstandard.ZstdDecompressor().decompress(f.read_at(packed, start), max_output_size=plain), 0
            while at < len(data):
                fields, body, after = parse_record(data, at)
                yield frame, at, fields, body
                at = after


def write_bundles(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, frame_bytes: int = 1 << 20, level: int = 3) -> DataFrame:
    """Writes a record per row of ``pages`` (page_id, url, html); returns the index (record_id, page_id, path, frame, offset).

    Of pages with equal payloads of at least ``least_revisit_bytes`` the one with the
    largest id is a response, the others revisit it; smaller payloads are all responses.
    ``folder`` must be one that all executors share; a bundle appears under its name only
    when complete.

    A null html is an empty payload, a null url an empty one. Rows that repeat an id each
    get a record, and only those with the shared payload are revisits. Rows without an id
    get records too, with a null ``page_id`` in the index; they can revisit a page, but
    none revisits them. An empty table writes nothing; other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    large = F.octet_length("html") >= least_revisit_bytes
    with WorkTables(pages.sparkSession, "warc-bundles") as work:
        # only digests cross the shuffle; the pages that revisit another are found before any html moves
        digests = work.keep(rows.filter(large).select("page_id", "digest"), "digests")
        latest = work.keep(digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1 and refers_to is not null").drop("n"), "latest")
        revisits = digests.join(latest, "digest").filter("not page_id <=> refers_to").select(
            F.col("page_id").alias("own_id"), F.col("digest").alias("own_digest"), "refers_to").distinct()
        typed = rows.join(work.keep(revisits, "revisits"), F.col("page_id").eqNullSafe(F.col("own_id")) & (F.col("digest") == F.col("own_digest")), "left")

        def run(batches):
            store, base = _store(folder)
            store.create_dir(base, recursive=True)
            name = f"{uuid.uuid4().hex}.warc.zst"
            packer, sizes, places, held, size = zstandard.ZstdCompressor(level=level, write_content_size=True), [], [], [], 0
            with store.open_output_stream(f"{base}/{name}.part") as out:

                def flush():
                    packed = packer.compress(b"".join(held))
                    out.write(packed)
                    sizes.append((len(packed), size))

                for batch in batches:
                    for page, url, html, refers_to in zip(*[c for c in batch.columns]):
                        name_of, record = warc_record(page.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py())
                        if held and size + len(record) > frame_bytes:
                            flush()
                            held, size = [], 0
                        places.append((name_of, page.as_py(), len(sizes), size))
                        held.append(record)
                        size += len(record)
                if held:
                    flush()
                out.write(seek_table(sizes))
            if not places:
                store.delete_file(f"{base}/{name}.part")
                return
            store.move(f"{base}/{name}.part", f"{base}/{name}")
            records, ids, frames, offsets = zip(*places)
            yield pa.RecordBatch.from_arrays(
                [pa.array(records), pa.array(ids, pa.int64()), pa.array([f"{folder}/{name}"] * len(ids)), pa.array(frames, pa.int64()),
                 pa.array(offsets, pa.int64())], names=["record_id", "page_id", "path", "frame", "offset"])

        return work.keep(typed.select("page_id", "url", "html", "refers_to").mapInArrow(
            run, "record_id string, page_id long, path string, frame long, offset long"), "index", result=True)


#: Consecutive frames of a bundle that are read in one piece.
FRAMES_PER_PIECE = 32


def read_bundles(index: DataFrame) -> DataFrame:
    """Every record of the indexed bundles: record_id, page_id, url, record_type, refers_to, payload_bytes, payload_digest, body.

    Bundles are read in pieces of some frames, dealt evenly to as many tasks as there are
    bundles. An index without rows gives none.
    """
    pieces = index.select("path", F.expr(f"frame div {FRAMES_PER_PIECE}").alias("piece")).distinct()
    bundles = index.agg(F.count_distinct("path")).first()[0]

    def run(batches):
        for batch in batches:
            for path, piece in zip(*[c.to_pylist() for c in batch.columns]):
                rows, size = [], 0
                for _, _, fields, body in read_bundle(path, slice(piece * FRAMES_PER_PIECE, (piece + 1) * FRAMES_PER_PIECE)):
                    rows.append({"record_id": fields["WARC-Record-ID"], "page_id": _page_of(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
                                 "record_type": fields["WARC-Type"], "refers_to": _page_of(fields.get("WARC-Refers-To")),
                                 "payload_bytes": int(fields["Payload-Length"]), "payload_digest": fields["WARC-Payload-Digest"][5:], "body": body})
                    size += len(body)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("record_id", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("body", pa.binary())])
    return pieces.repartition(max(1, bundles)).mapInArrow(
        run, "record_id string, page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, body binary")
