from __future__ import annotations

import base64
import hashlib
import io
import struct
import tempfile
from collections import defaultdict

import pytest
import zstandard

from almanac.llm import queries, warc
from tests.conftest import data_dir


def plainly(pages, least=0):
    groups = defaultdict(list)
    for i, html in pages:
        groups[html or ""].append(i)
    rows = []
    for i, html in pages:
        payload = (html or "").encode()
        first = min(groups[html or ""])
        copy = first != i and len(payload) >= least
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.append((i, len(payload), digest, "revisit" if copy else "response", first if copy else None))
    return sorted(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pages(spark, folder):
    pages = spark.read.parquet(data_dir(folder) + "/pages.parquet").select("page_id", "html").collect()
    assert sorted(map(tuple, queries.archived_pages(spark, data_dir(folder)).collect())) == plainly(pages)


ODD = [(5, "http://a.example/\r\nX: 1 é", "same"), (3, None, "same"), (9, "", "same"), (1, "u", None), (2, "u", ""),
       (7, "u", "\r\n\r\nWARC/1.1\r\n"), (8, "u", "é😀" * 400_000), (-4, "u", "other"), (-4, "u", "other")]


@pytest.mark.parametrize("least", [0, 4, 5])
def test_odd_pages_come_back_whole(spark, least):
    """Made-up pages: line breaks in urls and payloads, nulls, copies, long ones and a repeated row."""
    pages = spark.createDataFrame([(*r, 0) for r in ODD], "page_id long, url string, html string, refers_to int")
    assert sorted(map(tuple, warc.archived_pages(spark, pages, least).collect())) == plainly(
        [(i, h) for i, _, h in ODD], least)
    archives = warc.write_pages(spark, pages, tempfile.mkdtemp(prefix="almanac-warc-"), least)
    records = {r.record_id: r for r in warc.read_pages(archives).collect()}
    for i, url, html in ODD:
        record = records[f"urn:page:{i}"]
        if record.record_type == "response":
            assert record.payload == (html or "").encode()
        else:
            assert record.payload is None and records[record.refers_to].payload == (html or "").encode()
        assert record.target_uri == (url.replace("\r\n", "%0D%0A").replace(" ", "%20") if url else None)
    assert warc.archived_pages(spark, pages.limit(0)).collect() == []


def _archive(count=600, most=1 << 30):
    file = io.BytesIO()
    records = [warc.encode_record(i, f"http://example.org/{i}", f"<p>page {i} of many</p>".encode() * 9, None, "2000-01-01T00:00:00Z")
               for i in range(count)]
    written = warc.write_archive(iter(records), file, most)
    assert written[1] == len(file.getvalue())
    return records[:written[0]], file.getvalue()


def test_archive_has_its_dictionary_first_and_a_frame_per_record():
    records, data = _archive()
    magic, length = struct.unpack("<II", data[:8])
    assert magic == 0x184D2A5D
    packed = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + length]))
    first = packed.decompressobj()
    assert first.decompress(data[8 + length:]) == records[0] and first.unused_data
    assert list(warc.read_archive(io.BytesIO(data))) == records
    held = zstandard.ZstdCompressor().compress(data[8:8 + length])  # as other writers may store it
    other = struct.pack("<II", magic, len(held)) + held + data[8 + length:]
    assert list(warc.read_archive(io.BytesIO(other))) == records


def test_a_full_archive_ends_and_a_small_one_needs_no_dictionary():
    records, data = _archive(900, 1000)
    assert len(records) == warc.SAMPLES and list(warc.read_archive(io.BytesIO(data))) == records
    records, data = _archive(1)
    assert len(records) == 1 and list(warc.read_archive(io.BytesIO(data))) == records


def test_damage_is_reported():
    records, data = _archive(500)
    for broken in (data[:-3], data[:100], data[:-40] + bytes(8) + data[-32:], data + b"more"):
        with pytest.raises(ValueError):
            list(warc.read_archive(io.BytesIO(broken)))
    good = records[1]
    assert warc.decode_record(good).payload_bytes > 0
    for broken in (good[:-1], good.replace(b"page 1", b"page 2", 1), good.replace(b"WARC/1.1", b"WARC/9"),
                   good.replace(b"WARC-Date", b"Date"), good.replace(b"Content-Length: ", b"Content-Length: 1", 1),
                   good.replace(b"WARC-Type: response", b"WARC-Type: revisit")):
        with pytest.raises(ValueError):
            warc.decode_record(broken)
