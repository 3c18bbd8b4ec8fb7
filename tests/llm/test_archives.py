"""Pages and damaged archives in these tests are made up."""

import gzip
import hashlib
import random
import tempfile

from clicktrail.llm.archives import _record, read_archives, salvage, write_archives
from clicktrail.llm.queries import archived_pages

PAGES = "page_id long, url string, html string"


def record(number, payload=b"<p>text</p>"):
    return _record(str(number), "http://site.example/", payload, hashlib.sha256(payload).hexdigest(), None)


def found(data):
    return [(e.kind, e.start, e.end, e.fields.get("warc-record-id")) for e in salvage(data)]


def test_whole_table_round_trip(spark, sf001, sample_rows):
    wanted = {(r.page_id, len(r.html.encode()), hashlib.sha256(r.html.encode()).hexdigest()) for r in sample_rows("pages")}
    assert {tuple(r)[:3] for r in archived_pages(spark, sf001).collect()} == wanted


def test_equal_payloads_are_stored_once(spark):
    big = "é" * 50
    rows = [(3, "u\r\nx", big), (5, None, big), (2, "u", big), (7, "u", "small"), (8, "u", "small"), (9, "u", None), (None, "u", big)]
    rows += [(2, "u", big), (11, "u", "<br>\r\n\r\nWARC/1.1\r\n" * 20_000)]
    folder = tempfile.mkdtemp(prefix="run-") + "/archives"
    write_archives(spark.createDataFrame(rows, PAGES).selectExpr("*", "1 AS id", "2 AS first"), folder, file_records=2)
    entries = read_archives(spark, folder).collect()
    assert sorted((r.record_id or "", r.record_type, r.refers_to, r.payload_bytes, len(r.payload)) for r in entries) == [
        ("", "revisit", "2", 100, 0),
        ("11", "response", None, len(rows[-1][2]), len(rows[-1][2])),
        ("2", "response", None, 100, 100),
        ("2", "response", None, 100, 100),
        ("3", "revisit", "2", 100, 0),
        ("5", "revisit", "2", 100, 0),
        ("7", "response", None, 5, 5),
        ("8", "response", None, 5, 5),
        ("9", "response", None, 0, 0),
    ]
    empty = tempfile.mkdtemp(prefix="run-") + "/archives"
    write_archives(spark.createDataFrame([], PAGES), empty)
    assert read_archives(spark, empty).count() == 0


def test_salvage_goes_on_after_damage():
    for pack in (gzip.compress, bytes):
        members = [pack(record(i, f"<p>{i}</p>".encode() * 30)) for i in range(5)]
        sizes = [len(m) for m in members]
        starts = [sum(sizes[:i]) for i in range(6)]
        broken = bytearray(members[1])
        broken[len(broken) - 30] ^= 255  # changed content
        data = b"junk" + members[0] + bytes(broken) + members[2] + members[3][:-20] + members[4]
        kinds = [(kind, number) for kind, _, _, number in found(data)]
        assert kinds == [("gap", None), ("record", "<0>"), ("gap", None), ("record", "<2>"), ("gap", None), ("record", "<4>")]
        gaps = [(s, e) for kind, s, e, _ in found(data) if kind == "gap"]
        assert gaps == [(0, 4), (4 + starts[1], 4 + starts[2]), (4 + starts[3], 4 + starts[4] - 20)]
        covered = [(s, e) for _, s, e, _ in found(data)]
        assert covered[0][0] == 0 and covered[-1][1] == len(data)


def test_damaged_member_keeps_the_records_before_the_fault():
    records = [record(i, random.Random(i).randbytes(3000)) for i in range(60)]
    whole = gzip.compress(b"".join(records))
    broken = bytearray(whole)
    broken[-6] ^= 255  # the sum at the end
    assert [f[3] for f in found(bytes(broken))] == [*(f"<{i}>" for i in range(60)), None]
    more = gzip.compress(record(99))
    for data, follows in ((whole[:100_000], []), (whole[:100_000] + more, ["<99>"])):
        entries = found(data)
        numbers = [number for _, _, _, number in entries]
        n = numbers.index(None)
        assert 30 <= n <= 33 and numbers == [*(f"<{i}>" for i in range(n)), None, *follows]
        assert entries[n][1] == entries[0][2] and entries[n][2] == 100_000


def test_salvage_of_odd_files():
    assert found(b"") == []
    assert found(b"WARC/1.1\r\n") == [("gap", 0, 10, None)]
    assert found(b"\x1f\x8b\x08" * 50) == [("gap", 0, 150, None)]
    assert [f[0] for f in found(gzip.compress(record(1) + record(2)))] == ["record", "record"]
