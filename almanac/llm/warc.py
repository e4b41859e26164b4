"""Web archives (WARC 1.1) compressed with Zstandard, written and read by Spark tasks.

An archive starts with a skippable frame that holds the dictionary of all frames
after it. Each record is a frame of its own. Pages with equal payloads are stored
once: the others are ``revisit`` records, which name the record with the payload.

Archives are real files in a folder that all executors share: a local or mounted
path, or an address that pyarrow can open, such as ``hdfs://`` or ``s3://``.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.batches import cut
from almanac.llm.scratch import written
from almanac.session import new_work_dir

VERSION = b"WARC/1.1"
#: First bytes of the frame that holds the dictionary, and of any Zstandard frame.
DICTIONARY_FRAME, ZSTD_FRAME = 0x184D2A5D, 0xFD2FB528
#: Size of the dictionary, and the records and bytes at an archive's start that it is made from.
DICTIONARY_BYTES, SAMPLES, SAMPLE_BYTES = 1 << 15, 400, 1 << 22
#: A task starts a new archive once one has reached this size.
ARCHIVE_BYTES = 1 << 30
#: Bytes read at a time. Records are passed on in batches of about so many bytes.
READ_BYTES, BATCH_BYTES = 1 << 17, 1 << 23
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "urn:page:"
END = b"\r\n\r\n"


class Record(NamedTuple):
    """What a reader finds in a record. ``payload`` is null in revisits, whose length and digest are still known."""

    record_id: str
    record_type: str
    target_uri: str | None
    refers_to: str | None
    payload_digest: str
    payload_bytes: int
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base 32, as archives give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A record with a page's payload, or a revisit of another page's record."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" % len(payload) + END
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        # White space and control characters would end the header.
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
    }
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": f"<{PAGE_ID}{refers_to}>", "WARC-Profile": PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return VERSION + b"\r\n" + head.encode("utf-8", "surrogatepass") + b"\r\n" + block + END


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name, without the first line."""
    lines = head.decode("utf-8", "surrogatepass").split("\r\n")[1:]
    pairs = [line.partition(":") for line in lines]
    if not all(colon for _, colon, _ in pairs):
        raise ValueError("a header line has no colon")
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def decode_record(data: bytes) -> Record:
    """Parse one record; raises ValueError if a header or length is wrong."""
    head, found, rest = data.partition(END)
    if not found or head.split(b"\r\n", 1)[0] != VERSION:
        raise ValueError("no WARC header")
    fields = _fields(head)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length", "warc-payload-digest"} - fields.keys()
    if missing:
        raise ValueError(f"no {min(missing)}")
    if not fields["content-length"].isdecimal() or len(rest) != int(fields["content-length"]) + len(END):
        raise ValueError("the block isn't as long as its header says")
    if not rest.endswith(END):
        raise ValueError("the record doesn't end with two empty lines")
    http, found, payload = rest[:-len(END)].partition(END)
    length = _fields(http).get("content-length", "") if found else ""
    if not length.isdecimal():
        raise ValueError("no HTTP header with a length")
    kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
    refers_to = fields.get("warc-refers-to", "").strip("<>") or None
    if kind == "response":
        if len(payload) != int(length) or payload_digest(payload) != digest:
            raise ValueError("the payload isn't as its headers say")
    elif kind != "revisit" or payload or refers_to is None:
        raise ValueError(f"no valid record of type {kind}")
    return Record(fields["warc-record-id"].strip("<>"), kind, fields.get("warc-target-uri"), refers_to, digest,
                  int(length), payload if kind == "response" else None)


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:  # too little to learn from: such an archive has no dictionary
        return None


def write_archive(records: Iterable[bytes], file: BinaryIO, most_bytes: int = ARCHIVE_BYTES) -> tuple[int, int]:
    """Write records until they run out or the archive is full; returns their number and the bytes written.

    The first records are kept in memory until there are enough to make a dictionary from.
    """
    records, samples, size = iter(records), [], 0
    while len(samples) < SAMPLES and size < SAMPLE_BYTES and (record := next(records, None)) is not None:
        samples.append(record)
        size += len(record)
    if not samples:
        return 0, 0
    dictionary = _dictionary([s[:SAMPLE_BYTES // SAMPLES * 8] for s in samples])
    count = total = 0
    if dictionary:
        held = dictionary.as_bytes()
        total += file.write(struct.pack("<II", DICTIONARY_FRAME, len(held)) + held)
    packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    waiting = iter(samples)
    del samples
    while total < most_bytes or count == 0:
        record = next(waiting, None) or next(records, None)
        if record is None:
            return count, total
        total += file.write(packer.compress(record))
        count += 1
    # A full archive still takes the records that were read ahead for its dictionary.
    for record in waiting:
        total += file.write(packer.compress(record))
        count += 1
    return count, total


def read_archive(file: BinaryIO) -> Iterator[bytes]:
    """The records of an archive, one frame at a time; raises ValueError if it is damaged."""
    start = file.read(8)
    dictionary = None
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == DICTIONARY_FRAME:
        length = struct.unpack("<I", start[4:])[0]
        held, start = file.read(length), b""
        if len(held) != length:
            raise ValueError("the dictionary is cut off")
        if held[:4] == struct.pack("<I", ZSTD_FRAME):  # dictionaries may be compressed themselves
            held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
        dictionary = zstandard.ZstdCompressionDict(held)
    unpacker = zstandard.ZstdDecompressor(dict_data=dictionary)
    data = start or file.read(READ_BYTES)
    while data:
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the last record is cut off")
            try:
                parts.append(frame.decompress(data))
            except zstandard.ZstdError as error:
                raise ValueError(f"no valid frame: {error}") from error
            data = frame.unused_data if frame.eof else file.read(READ_BYTES)
        yield b"".join(parts)
        data = data or file.read(READ_BYTES)


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def repeated_pages(spark: SparkSession, pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id``, ``content`` (digest) and ``refers_to`` of pages whose payload another page has already.

    Payloads are equal if their SHA-256 is. The smallest id of each is the one referred to.
    """
    keys = written(spark, pages.where(F.octet_length("payload") >= least_bytes).select("page_id", "content"), "payloads")
    firsts = keys.groupBy("content").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    repeated = keys.join(firsts.drop("n"), "content").where("page_id != refers_to").distinct()
    # Written, few of them are known to be few, and the payloads need no shuffle.
    return written(spark, repeated, "repeated-pages")


def write_pages(spark: SparkSession, pages: DataFrame, folder: str, least_bytes: int = 0,
                date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page into archives in ``folder`` and list them: ``path``, ``records``, ``bytes``.

    ``pages`` has ``page_id``, ``url`` and ``html``, which is the payload in UTF-8
    (null: empty). Of pages with equal payloads of at least ``least_bytes``, the
    one with the smallest id is a response and the others revisit it. A repeated
    row is written again, as the same type. An empty table gives no archive;
    further columns are ignored. ``date`` is when the pages were fetched.

    Archives of tasks that failed may stay in the folder, but are not in the list.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("content"))
    rows = rows.join(repeated_pages(spark, rows, least_bytes), ["page_id", "content"], "left").select(
        F.col("page_id").cast("long"), "url", "payload", F.col("refers_to").cast("long"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in cut(batches, 2, 1024):
            for page, url, html, refers_to in zip(*batch.columns):
                yield encode_record(page.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py(), date)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _opened(folder)
        system.create_dir(root, recursive=True)
        left = records(batches)
        while True:
            name = f"{uuid.uuid4().hex}.warc.zst"
            first = next(left, None)
            if first is None:
                return
            with system.open_output_stream(f"{root}/{name}") as file:
                count, size = write_archive(_with_first(first, left), file)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count], "bytes": [size]})

    return written(spark, rows.mapInArrow(run, "path string, records long, bytes long"), "archives")


def _with_first(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    yield first
    yield from rest


def read_pages(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record in the archives at ``path``: the fields of ``Record``, ``payload`` only if asked for.

    Each archive is read by one task, record by record. Damage, wrong lengths and
    wrong digests raise an error that names the archive and the record.
    """
    kinds = {"record_id": pa.string(), "record_type": pa.string(), "target_uri": pa.string(), "refers_to": pa.string(),
             "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    if not payloads:
        kinds.pop("payload")

    def batch_of(held: list[Record]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([getattr(r, n) for r in held], k) for n, k in kinds.items()],
                                          list(kinds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            system, place = _opened(path)
            held, size, number = [], 0, 0
            with system.open_input_stream(place) as file:
                try:
                    for number, data in enumerate(read_archive(file), 1):
                        held.append(decode_record(data))
                        size += len(data) if payloads else 1000
                        if size > BATCH_BYTES:
                            yield batch_of(held)
                            held, size = [], 0
                except ValueError as error:
                    raise ValueError(f"{path}, record {number}: {error}") from error
            if held:
                yield batch_of(held)

    count = max(1, archives.count())
    schema = ", ".join(f"{n} {'long' if k == pa.int64() else 'binary' if k == pa.binary() else 'string'}"
                       for n, k in kinds.items())
    return archives.select("path").repartitionByRange(count, "path").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive all pages in the shared folder and read them back, without their payloads.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to`` (the page that a revisit refers to).
    """
    archives = write_pages(spark, pages, new_work_dir(spark, "warc"), least_bytes)

    def page(name: str) -> Column:
        return F.substr(name, F.lit(len(PAGE_ID) + 1)).try_cast("long")

    return read_pages(archives, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
