"""Pages survive being written into archives, whatever their length and bytes."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest

from marketflow.llm import web_archives as wa

SCHEMA = "page_id long, url string, html string, digest string"
# Made-up pages: repeated, empty and missing ones, one in many segments, and one that looks like an archive.
LONG = "é🙂\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n" * 500
PAGES = [(3, "http://a/3", "same", "x"), (1, "http://a/1", "same", None), (2, None, "same", "y"), (4, "http://a/\r\n4 x", LONG, None),
         (5, "http://a/5", "", None), (6, "http://a/6", None, None), (7, "http://a/7", "a" * 999, None), (None, None, "same", None),
         (None, "http://a/", "alone", None), (4, "http://a/4", LONG, None)]


def sha1(text: str) -> str:
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


@pytest.mark.parametrize("options", [{}, {"segment": 100, "chunk": 7, "records": 3}])
def test_round_trip(spark, scratch, options):
    wa.write_archives(spark.createDataFrame(PAGES, SCHEMA).repartition(3), scratch, **options)
    found = wa.read_archives(spark, scratch).collect()
    assert all(r.problem is None for r in found) and len({r.record_id for r in found}) == len(PAGES)
    got = sorted(((r.page_id, r.record_type, r.refers_to, r.digest, r.payload_bytes,
                   r.payload and bytes(r.payload).decode()) for r in found), key=str)
    expected = []
    for i, _, html, _ in PAGES:
        html = html or ""
        first = {"same": "1", "": "5"}.get(html)
        revisit = first is not None and str(i) != first
        expected.append((None if i is None else str(i), "revisit" if revisit else "response", first if revisit else None,
                         f"sha1:{sha1(html)}", len(html.encode()), None if revisit else html or b""))
    assert got == sorted(expected, key=str)
    assert {r.url for r in found if r.page_id == "4"} == {"http://a/%0D%0A4%20x", "http://a/4"}


def test_small_payloads_are_not_revisited(spark, scratch):
    wa.write_archives(spark.createDataFrame(PAGES, SCHEMA), scratch, least=5)
    assert {r.record_type for r in wa.read_archives(spark, scratch).collect()} == {"response"}


def test_no_pages(spark, scratch):
    wa.write_archives(spark.createDataFrame([], SCHEMA), scratch)
    assert wa.read_archives(spark, scratch).collect() == []


def record(number: int, body: bytes, total: int | None = None) -> bytes:
    """A made-up segment of a record named <r>."""
    lines = ["WARC/1.1", f"WARC-Type: {'response' if number == 1 else 'continuation'}", f"WARC-Record-ID: <r{'' if number == 1 else number}>",
             f"WARC-Segment-Number: {number}", f"Content-Length: {len(body)}"]
    lines += ["WARC-Segment-Origin-ID: <r>"] * (number > 1) + [f"WARC-Segment-Total-Length: {total}"] * (total is not None)
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def test_segments_are_put_in_order_and_verified(spark, tmp_path):
    first, second, third = b"HTTP/1.1 200 OK\r\n", b"\r\nhel", b"lo"
    cases = {"right": ([record(3, third, 24), record(1, first)], [record(2, second)]),
             "missing": ([record(3, third, 24)], [record(1, first)]),
             "short": ([record(1, first), record(2, second, 99)], [])}
    found = {}
    for name, files in cases.items():
        (tmp_path / name).mkdir()
        for k, records in enumerate(files):
            # Record by record compressed, as other tools do.
            (tmp_path / name / f"{k}.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
        row, = wa.read_archives(spark, str(tmp_path / name)).collect()
        found[name] = row.problem or bytes(row.payload)
    assert found == {"right": b"hello", "missing": "segments [1, 3]", "short": "22 bytes instead of 99"}


def test_what_is_no_archive_is_an_error():
    with pytest.raises(ValueError, match="begins with"):
        list(wa.parse_archive(b"plain text"))
    with pytest.raises(ValueError, match="ends within"):
        list(wa.parse_archive(record(1, b"0123456789")[:-8]))
