import random

import pytest
import xxhash

from clicktrail.llm.simhash import fingerprint_links, near_duplicates, simhash
from clicktrail.llm.components import connected_components


def slow_simhash(text, n=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    """Smallest id reachable over links, by plain search."""
    roots = {}
    for start in sorted(prints):
        if start in roots:
            continue
        todo = [start]
        roots[start] = start
        while todo:
            at = todo.pop()
            for other in prints:
                if other not in roots and (prints[at] ^ prints[other]).bit_count() <= distance:
                    roots[other] = start
                    todo.append(other)
    return roots


def test_fingerprint_equals_brute_force(sample_rows):
    texts = [r.text for r in sample_rows("documents")[:120]] + [None, "", " \n", "One", "one TWO", "É É É é", "a\x1cb c d"]
    for text in texts:
        assert simhash(text) % 2**64 == slow_simhash(text), text


def test_whole_table_equals_brute_force(spark, sf001):
    rows = near_duplicates(spark.read.parquet(f"{sf001}/documents.parquet")).collect()
    wanted = groups({r.doc_id: r.fingerprint % 2**64 for r in rows}, 3)
    assert {r.doc_id: r.component_id for r in rows} == wanted


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_join_all_close_fingerprints(spark, distance):
    draw = random.Random(distance)
    prints = [0, 2**64 - 1]
    for _ in range(40):  # chains and balls of fingerprints a few bits apart
        at = draw.getrandbits(64)
        for _ in range(12):
            prints.append(at)
            at ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, distance + 1)))
    signed = sorted({p - 2**64 if p >> 63 else p for p in prints})
    table = spark.createDataFrame([(p,) for p in signed], "fp long")
    roots = {r.node: r.root for r in connected_components(fingerprint_links(table, distance)).collect()}
    by_index = groups({i: p % 2**64 for i, p in enumerate(signed)}, distance)
    assert {p: roots.get(p, p) for p in signed} == {signed[i]: signed[root] for i, root in by_index.items()}


def test_odd_rows(documents):
    text = " ".join(f"word{i}" for i in range(400))
    docs = documents((5, text), (3, text), (3, text), (7, None), (6, "  "), (None, text), (8, "one"), (9, "x " * 300_000))
    rows = near_duplicates(docs.selectExpr("*", "1 AS fp", "2 AS root")).collect()
    found = sorted((r.doc_id or 0, r.component_id) for r in rows)
    assert found == [(0, 3), (3, 3), (3, 3), (5, 3), (6, 6), (7, 6), (8, 8), (9, 9)]
    assert near_duplicates(docs.limit(0)).count() == 0
