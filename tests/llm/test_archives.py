from __future__ import annotations

import hashlib

import pytest

from cellforge.llm.archives import arc_records, key_of, read_arcs, read_warcs, record_id, with_originals, write_warcs

NAMES = {1: b"URL IP-address Archive-date Content-type Archive-length"}
NAMES[2] = b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def arc(version: int, pages: list[tuple[int, str, bytes]]) -> bytes:
    note = b"%d 0 Tests\n%s\n" % (version, NAMES[version])
    parts = [b"filedesc://t.arc 0.0.0.0 20000101000000 text/plain %d\n%s\n" % (len(note), note)]
    for key, url, payload in pages:
        block = b"HTTP/1.0 200 OK\r\nX-Key: %d\r\n\r\n%s" % (key, payload)
        more = b" 200 - - 7 t.arc" if version == 2 else b""
        parts.append(b"%s 192.0.2.9 19991231235958 text/html%s %d\n%s\n" % (url.encode(), more, len(block), block))
    return b"".join(parts)


PAGES = [
    (9, "http://a.example/", b"x" * 100),
    (3, "http://b.example/with space", b"x" * 100),
    (4, "http://c.example/", b"x" * 99),
    (5, "http://d.example/", b"x" * 99),
    (6, "http://e.example/", b""),
    (7, "http://f.example/", b"WARC/1.1\r\n\r\n\r\n\r\nWARC-Type: response " * 9),
    (8, "http://g.example/", bytes(range(256)) * 500),
    (10, " starts with a space", b"odd"),
    (11, "filedesc://not-the-first.record", b"odd"),
    (-2, "http://h.example/", "né 東".encode() * 40),
]


@pytest.mark.parametrize("version", [1, 2])
def test_record_lines_of_both_versions(version):
    records = list(arc_records(arc(version, PAGES)))
    assert [r["url"].decode() for r in records] == [u for _, u, _ in PAGES]
    assert {r["date"] for r in records} == {b"19991231235958"}
    with pytest.raises(ValueError, match="ends early"):
        list(arc_records(arc(version, PAGES)[:-30]))


def test_round_trip(spark, tmp_path):
    files = [(arc(1, PAGES[:3]), "a"), (arc(2, PAGES[3:]), "b"), (arc(1, []), "c"), (None, "d")]
    folder = str(tmp_path / "warc")
    write_warcs(with_originals(read_arcs(spark.createDataFrame(files, "content binary, key string"), "X-Key")), folder, most_bytes=10_000)
    assert len(list((tmp_path / "warc").glob("*.gz"))) > 3
    got = {r.key: tuple(r)[1:] for r in read_warcs(spark, folder).collect()}
    first = {}
    for key, _, payload in sorted(PAGES):
        first.setdefault(payload if len(payload) >= 100 else key, key)
    assert got == {
        key: (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            "response" if first.get(payload, key) == key else "revisit",
            None if first.get(payload, key) == key else first[payload],
        )
        for key, _, payload in PAGES
    }


def test_identifiers_carry_their_key():
    for key in (0, 1, -5, 2**61 - 1, -(2**61)):
        assert key_of(record_id(key)) == key
