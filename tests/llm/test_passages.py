import random

import numpy as np
import pyarrow as pa
import xxhash

from clicktrail.llm.passages import _text_windows, alike_passages, compact_windows, repeated_passages, word_hashes
from clicktrail.llm.queries import documents_by_shared_passages


def words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]


def linked(pairs):
    """Groups of doc_ids that the pairs connect."""
    groups = []
    for a, b in pairs:
        joined = {a, b}.union(*[g for g in groups if a in g or b in g])
        groups = [g for g in groups if not g & joined] + [joined]
    return sorted(map(sorted, groups))


def test_compact_windows_hold_each_run_once():
    order = np.random.default_rng(3).permutation(200).astype(np.uint64)
    held = {}
    for at, before, after in zip(*compact_windows(order, 12), strict=True):
        for first in range(at - before, at + 1):
            for last in range(max(at, first + 11), at + after + 1):
                assert (first, last) not in held
                held[first, last] = at
    wanted = {(i, j): i + int(np.argmin(order[i : j + 1])) for i in range(200) for j in range(i + 11, 200)}
    assert held == wanted


def test_equal_entries_hold_each_run_once():
    order = np.random.default_rng(4).integers(0, 9, 150).astype(np.uint64)
    held = [
        (first, last, at)
        for at, before, after in zip(*compact_windows(order, 12), strict=True)
        for first in range(at - before, at + 1)
        for last in range(max(at, first + 11), at + after + 1)
    ]
    assert sorted(held) == [(i, j, i + int(np.argmin(order[i : j + 1]))) for i in range(150) for j in range(i + 11, 150)]


def test_words_of_many_texts_are_hashed_at_once():
    texts = [" ".join("Ab\u00e9"[i % 3] * i for i in range(1, 70)), None, "", " \t one\x0btwo\n", "\u2003x", "last"]
    wanted = [[xxhash.xxh64_intdigest(w) for w in (t or "").encode().lower().split()] for t in texts]
    assert [h.tolist() for h in word_hashes(pa.array(texts))] == wanted


def test_windows_end_with_their_text():
    texts = [np.full(60, 7, np.uint64), np.full(70, 7, np.uint64), *np.random.default_rng(5).integers(0, 2**63, (3, 90), np.uint64)]
    alone = [_text_windows([i], [t]) for i, t in enumerate(texts)]
    together = _text_windows(range(5), texts)
    rows = [sorted(zip(*(c.tolist() for c in w), strict=True)) for w in (together, map(np.concatenate, zip(*alone, strict=True)))]
    assert rows[0] == rows[1] and {r[2] for r in rows[0]} == set(range(5))


def test_finds_exact_and_changed_passages(documents):
    passage = words(0, 60)
    changed = [*passage[:30], "other", *passage[31:]]
    inserted = [*passage[:30], "more", *passage[30:]]
    own = [words(i, 90) for i in range(1, 8)]
    texts = [own[0] + passage, passage + own[1], own[2] + changed + own[3], inserted + own[4], own[5] + passage[:44], own[6]]
    rows = repeated_passages(documents(*[(i, " ".join(t).upper() if i == 1 else " ".join(t)) for i, t in enumerate(texts)])).collect()
    assert linked((r.doc_id, r.other_doc_id) for r in rows) == [[0, 1, 2, 3]]
    assert all(r.similarity >= 0.8 for r in rows)
    exact = next(r for r in rows if (r.doc_id, r.other_doc_id) == (0, 1))
    assert (exact.first_word, exact.last_word, exact.other_first_word, exact.other_last_word) == (90, 149, 0, 59)


def test_whole_table_loses_no_exact_passage(spark, sf001, sample_rows):
    holders = {}
    for r in sample_rows("documents"):
        own = r.text.lower().split() if r.text.isascii() else []
        for i in range(len(own) - 49):
            holders.setdefault(tuple(own[i : i + 50]), set()).add(r.doc_id)
    pairs = repeated_passages(spark.read.parquet(f"{sf001}/documents.parquet")).collect()
    group = {d: i for i, g in enumerate(linked((r.doc_id, r.other_doc_id) for r in pairs)) for d in g}
    shared = [h for h in holders.values() if len(h) > 1]
    assert shared and all(len({group.get(d, -d - 1) for d in h}) == 1 for h in shared)


def test_an_original_connects_its_edited_copies(documents):
    original = words(20, 60)
    copies = [[*original[:i], f"edit{n}", *original[i + 1 :]] for n in range(10) for i in range(20, 40)]
    texts = [words(100 + n, 30) + c + words(900 + n, 30) for n, c in enumerate([*copies, original])]
    rows = repeated_passages(documents(*[" ".join(t) for t in texts])).collect()
    assert linked((r.doc_id, r.other_doc_id) for r in rows) == [list(range(201))]
    assert len(rows) < 201 * 10


def test_every_passage_of_a_pair_is_listed(documents):
    first, second, third = (words(i, 80) for i in (30, 31, 32))
    one = first + words(33, 5) + second + words(34, 200) + third
    other = first + words(35, 60) + second + words(36, 10) + third
    rows = repeated_passages(documents(" ".join(one), " ".join(other))).collect()
    wanted = {(0, 79, 0, 79), (85, 164, 140, 219), (365, 444, 230, 309)}
    assert {(r.first_word, r.last_word, r.other_first_word, r.other_last_word) for r in rows} == wanted
    found = alike_passages(*(np.array([hash(w) & 0xFFFFFFF for w in t]) for t in (one, other)))
    assert [f[:4] for f in found] == sorted(wanted)


def test_every_copy_within_a_document_is_listed(documents):
    passage = words(40, 60)
    twice = passage[:40] + words(41, 100) + passage + words(42, 70) + passage
    rows = repeated_passages(documents(" ".join(twice), " ".join(words(43, 50) + passage))).collect()
    assert {(r.first_word, r.last_word, r.other_first_word) for r in rows} == {(140, 199, 50), (270, 329, 50)}


def test_documents_are_listed_with_class_and_passages(spark, sf001):
    assert documents_by_shared_passages(spark, sf001).columns == ["doc_id", "class_id", "passages"]


def test_odd_rows(documents):
    text = " ".join(words(9, 80))
    docs = documents((1, None), (2, ""), (3, text), (3, text), (None, text), (5, "same " * 100_000), (6, "same " * 70), (8, text))
    rows = repeated_passages(docs.selectExpr("*", "1 AS doc", "2 AS a", "3 AS key")).collect()
    assert {(r.doc_id, r.other_doc_id) for r in rows} == {(3, 8), (5, 6)}
    assert repeated_passages(docs.limit(0)).count() == 0
