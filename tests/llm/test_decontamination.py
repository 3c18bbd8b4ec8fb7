import hashlib
import re

from clicktrail.llm.decontamination import benchmark_hits
from clicktrail.llm.queries import contaminated_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    windows = {}
    for item_id, text in items:
        w = words(text)
        size = min(len(w), 10)
        for i in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(str(item_id))
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if ids := windows.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= ids
        yield doc_id, len(w), len(hit), tuple(sorted(found))


def test_whole_table_equals_brute_force(spark, sf001, sample_rows):
    docs, items = ([tuple(r)[:2] for r in sample_rows(t)] for t in ("documents", "benchmark"))
    wanted = {
        (a, b, c, len(d), hashlib.sha256(",".join(d).encode()).hexdigest(), c > 0) for a, b, c, d in expected(docs, items)
    }
    assert {tuple(r) for r in contaminated_documents(spark, sf001).collect()} == wanted
    assert sum(x[-1] for x in wanted) > 5


def test_odd_rows(documents, spark):
    passage = " ".join(f"w{i}" for i in range(12))
    items = [(1, passage), (2, "Solo"), (2, "Solo"), (3, None), (4, "..."), (10, "zwei É drei"), (11, passage + " w12")]
    docs = [
        (1, passage.upper()),
        (1, passage.upper()),
        (2, "a SOLO, solo"),
        (3, None),
        (4, ""),
        (5, "zwei é drei zwei É drei"),
        (6, " ".join(passage.split()[:9])),
        (7, passage + " x " + passage),
        (8, "--- " * 20_000 + passage),
    ]
    table = documents(*docs).selectExpr("*", "1 AS words", "2 AS fingerprint", "3 AS item_id")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = sorted((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in benchmark_hits(table, benchmark).collect())
    assert found == sorted(expected(docs, items))
    assert [r.n_hit for r in benchmark_hits(table, benchmark.limit(0)).collect()] == [0] * len(docs)
    assert benchmark_hits(table.limit(0), benchmark).count() == 0


def test_greek_capitals_are_found_whatever_follows_them(documents, spark):
    passage = [f"{c}ΛΟΓΟΣ" for c in "ΑΒΓΔΕΖΗΘΙΚΛΜ"]
    benchmark = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    assert [r.n_hit for r in benchmark_hits(documents(":".join(passage)), benchmark).collect()] == [12]


def test_no_python_in_the_plan(spark, sf001):
    plan = contaminated_documents(spark, sf001)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
