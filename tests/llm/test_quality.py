import numpy as np
from pyspark.sql import functions as F

from clicktrail.llm.quality import judge_documents

LABELS = "doc_id long, quality int, toxic int"


def test_held_out_accuracy(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/../sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held = F.xxhash64("doc_id") % 4 == 0
    judged = judge_documents(docs, labels.where(~held)).join(labels.where(held).withColumnRenamed("toxic", "is_toxic"), "doc_id")
    rows = judged.select("keep", (F.col("quality") == 1) & (F.col("is_toxic") == 0)).toPandas().to_numpy()
    assert len(rows) > 800
    assert np.mean(rows[:, 0] == rows[:, 1]) > 0.97


def test_sparse_sections_lean_on_their_host(spark):
    """A section with one document takes over most of what its host tells."""
    rows = [(i, ("BUY!! NOW!! " if i % 10 < 8 and i < 400 else "some calm words ") * 9, "bad" if i < 400 else "good", "en") for i in range(800)]
    rows += [(900, "some calm words", "bad", "fr"), (901, "some calm words", "good", "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int("calm" in t), 0) for i, t, _, _ in rows[::3]], LABELS)
    judged = {r.doc_id: r for r in judge_documents(docs, labels).collect()}
    assert judged[900].section_poor > 0.5 > judged[901].section_poor
    assert judged[900].poor > judged[901].poor
    assert not judged[0].keep and judged[901].keep


def test_odd_rows(spark, documents):
    docs = documents((1, None), (2, ""), (None, "text"), (4, "w " * 200_000), (4, "again")).withColumn("source", F.lit(None).cast("string"))
    docs = docs.selectExpr("*", "1 AS host", "2 AS odds", "3 AS section")
    labels = spark.createDataFrame([(1, 1, None), (2, 1, 0), (2, 0, 0), (77, 1, 1), (None, 0, 0)], LABELS)
    assert judge_documents(docs, labels).count() == 5
    assert [r.keep for r in judge_documents(docs, labels.limit(0)).collect()] == [True] * 5
    assert judge_documents(docs.limit(0), labels).count() == 0
