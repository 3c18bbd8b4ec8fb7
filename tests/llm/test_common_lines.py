import hashlib
import time
from collections import defaultdict

from clicktrail.llm.common_lines import drop_common_lines
from clicktrail.llm.queries import documents_without_common_lines

SPACE = " \t\n\x0b\f\r"
LONG = "a line that is long enough to be compared at all"


def key(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def expected(rows):
    holders = defaultdict(list)
    for doc_id, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(h := holders[key(x)]) < 5 or max(h) == doc_id]
        yield doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)


def test_whole_table_equals_brute_force(spark, sf001, sample_rows):
    rows = [(r.doc_id, r.text) for r in sample_rows("documents")]
    wanted = {(a, b, c, hashlib.sha256(d.encode()).hexdigest()) for a, b, c, d in expected(rows)}
    assert {tuple(r) for r in documents_without_common_lines(spark, sf001).collect()} == wanted
    assert any(c for _, _, c, _ in wanted)


def test_odd_rows(documents):
    rows = [(i, f"own {i}\n  {LONG.upper() if i % 2 else LONG}\t\n") for i in range(5)]
    rows += [(9, None), (10, ""), (11, LONG + "é"), (12, LONG + "É"), (13, "\n".join([LONG] * 3))]
    found = {(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in drop_common_lines(documents(*rows)).collect()}
    assert found == set(expected(rows))
    assert (13, 3, 0, "\n".join([LONG] * 3)) in found


def test_null_ids_repeated_rows_and_clashing_columns(documents, spark):
    docs = documents(*[(None, LONG)] * 5, (1, LONG), (1, LONG)).selectExpr("*", "'x' AS key", "'y' AS lost", "1 AS n_lines")
    rows = drop_common_lines(docs).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_dropped, r.key, r.lost) for r in rows) == sorted(
        [(0, "", 1, "x", "y")] * 5 + [(1, LONG, 0, "x", "y")] * 2
    )
    assert drop_common_lines(docs.limit(0)).count() == 0


def test_work_grows_with_the_lines(documents):
    def seconds(n):
        text = "\n".join(f"{LONG} {i}" for i in range(n))
        docs = documents(*[text] * 5)
        start = time.perf_counter()
        assert drop_common_lines(docs).agg({"n_dropped": "sum"}).first()[0] == 4 * n
        return time.perf_counter() - start

    seconds(10)
    assert seconds(80_000) < 10 * seconds(20_000)  # 16 times if every line searched all lost ones


def test_no_python_in_the_plan(spark, sf001):
    plan = documents_without_common_lines(spark, sf001)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
