"""Each stage of the corpus pipeline on small tables with odd rows.

All texts are made up for the tests.
"""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

WORDS = [a + b for a in "ba do ri su mel tor kan".split() for b in "len dor vik sta ro mi".split()]


def prose(seed, n=120):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels for documents 0 to 199, of which the even ones are poor, and one benchmark item."""
    path = tmp_path_factory.mktemp("corpus")
    labels = [(i, i % 2, 0) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", prose("item", 30))], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def kept(stage, spark, docs, folder):
    """Ids and texts after a stage, which leaves the columns as they are."""
    clashing = docs.selectExpr("*", "'x' AS dropped", "1 AS key", "2 AS component_id", "3 AS text_key")
    out = stage(spark, clashing, folder)
    assert out.columns == clashing.columns and out.dtypes == clashing.dtypes
    assert stage(spark, clashing.limit(0), folder).count() == 0
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)


def test_poor_documents_go_with_or_without_an_id(spark, folder, documents):
    junk = "win$$$ !!! 000 ### "
    labelled = [(i, prose(i) if i % 2 else junk * (20 + i)) for i in range(200)]
    extra = [(None, junk * 40), (None, prose("new")), (1, junk * 30), (900, None)]
    left = kept(pipeline.keep_good_documents, spark, documents(*labelled, *extra), folder)
    assert [t for i, t in left if i is None] == [prose("new")]
    assert {i for i, _ in left if i is not None} - {900} == set(range(1, 200, 2))
    assert (1, junk * 30) not in left


def test_common_lines_go_and_documents_stay(spark, folder, documents):
    line = "This line stands in many documents of the table."
    docs = documents(*[(i, f"{line}\nown {i}") for i in range(6)], (None, line), (7, None))
    assert kept(pipeline.remove_common_lines, spark, docs, folder) == sorted(
        [*[(i, f"own {i}") for i in range(5)], (5, f"{line}\nown 5"), (None, ""), (7, "")], key=str
    )
    out = pipeline.remove_common_lines(spark, docs, folder)
    assert out.where(F.char_length("text") != F.col("n_chars")).count() == 0


def test_one_row_of_near_copies_stays(spark, folder, documents):
    text, other = prose("copy", 2000), prose("other", 2000)
    near = text + " end"
    docs = [(5, text), (3, near), (3, near), (None, text), (None, other), (None, other), (8, None), (9, ""), (10, prose("own", 2000))]
    left = kept(pipeline.keep_one_of_near_copies, spark, documents(*docs), folder)
    assert left == sorted([(3, near), (None, other), (8, None), (10, prose("own", 2000))], key=str)


def test_benchmark_passages_go_with_or_without_an_id(spark, folder, documents):
    leak = f"{prose('before')} {prose('item', 30).upper()} {prose('after')}"
    docs = [(1, leak), (1, prose("clean")), (None, leak), (None, prose("fine")), (2, None), (2, None)]
    left = kept(pipeline.keep_uncontaminated_documents, spark, documents(*docs), folder)
    assert left == sorted([(1, prose("clean")), (None, prose("fine")), (2, None), (2, None)], key=str)


def test_whole_run(spark, folder, documents, tmp_path):
    rows = documents(*[(i, prose(i)) for i in range(50)], (60, prose(1)), (61, None))
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    packed = pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} <= {*range(50), 61}
