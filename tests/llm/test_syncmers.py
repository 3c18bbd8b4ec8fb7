import random

import numpy as np
from pyspark.sql import functions as F

from clicktrail.llm import syncmers
from clicktrail.llm.syncmers import ANCHOR, INNER, anchors, fingerprint, fingerprints, likeness, likeness_column


def test_anchors_are_closed_syncmers():
    data = random.Random(1).randbytes(3000) + b"ab" * 100
    step = ANCHOR - INNER
    values = np.array([int.from_bytes(data[i : i + INNER], "little") for i in range(len(data) - INNER + 1)], np.uint64)
    inner = syncmers._mixed(values).tolist()
    wanted = [i for i in range(len(data) - ANCHOR + 1) if min(inner[i : i + step + 1]) in (inner[i], inner[i + step])]
    assert anchors(data)[1].tolist() == wanted


def test_long_texts_are_read_in_parts(monkeypatch):
    text = " ".join(map(str, random.Random(2).choices(range(10**6), k=3000)))
    whole = fingerprint(text)
    fingerprint.cache_clear()
    monkeypatch.setattr(syncmers, "CHUNK", 1000)
    assert fingerprint(text) == whole


def test_edited_texts_are_likelier_than_others(sample_rows):
    texts = [r.text for r in sample_rows("documents")[:300]]
    closer = 0
    for a, b in zip(texts, texts[1:], strict=False):
        cut = len(a) - len(a) // 3
        closer += likeness(fingerprint(a), fingerprint(a[:cut] + b[: len(a) - cut])) > likeness(fingerprint(a), fingerprint(b))
    assert closer > 290


def test_small_edits_of_long_texts_show():
    draw = random.Random(3)
    words = [str(draw.randrange(10**5)) for _ in range(200_000)]
    whole = fingerprint(" ".join(words))
    for _ in range(3):
        edited = words.copy()
        for i in draw.sample(range(len(words)), 1000):
            edited[i] = "x"
        assert 0.9 < likeness(whole, fingerprint(" ".join(edited))) < 1
    part = " ".join(words[:500])
    assert likeness(whole, fingerprint(part)) < 0.1


def test_likeness_is_the_share_of_common_anchors(sample_rows):
    def common(a, b):
        one, other = (set(anchors(bytes(INNER) + t.encode() + bytes(INNER))[0].tolist()) for t in (a, b))
        return len(one & other) / len(one | other)

    texts = [r.text for r in sample_rows("documents") if r.text and len(r.text) > 500][:100]
    off = [abs(likeness(fingerprint(a), fingerprint(a[: len(a) // 2] + b)) - common(a, a[: len(a) // 2] + b)) for a, b in zip(texts, texts[1:])]
    assert sum(off) / len(off) < 0.05


def test_odd_texts(spark):
    rows = spark.createDataFrame([(["", None, "a", "a" * 300_000, "é"],), (None,), ([],)], "t array<string>")
    prints = [r[0] for r in rows.select(fingerprints(F.col("t"))).collect()]
    assert prints[0][0] == prints[0][1] and len(set(prints[0])) == 4
    assert prints[1:] == [None, []]
    pairs = spark.createDataFrame([(prints[0][0], prints[0][0]), (None, "00000001")], "a string, b string")
    assert [r[0] for r in pairs.select(likeness_column(F.col("a"), F.col("b"))).collect()] == [1.0, None]
    assert likeness("0000000100000002", "0000000200000001") == 0.5
