"""Reading raw click folders and stored journeys."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clicktrail.plans.journeys import read_journeys
from clicktrail.sources.clicks import ClickSchemaError, raw_clicks, valid_clicks
from clicktrail.sources.store import TableStore

COLUMNS = "userid string, eventtimestamp bigint, referrerurl string, targeturl string, platform string"


def test_nested_folders_stray_files_and_path_order(spark):
    root = tempfile.mkdtemp(prefix="run-")
    # Made-up clicks for the test.
    first = spark.createDataFrame([("u1", 1, "", "https://a.example/1", "desktop"), ("u2", 2, None, "https://b.example", None)], COLUMNS)
    second = spark.createDataFrame([("u1", 3, "https://a.example/1", "https://c.example", "mobile")], COLUMNS)
    first.coalesce(1).write.parquet(os.path.join(root, "a", "day=1"))
    second.coalesce(1).write.parquet(os.path.join(root, "b", "nested", "deeper"))
    with open(os.path.join(root, "a", "notes.txt"), "w") as f:
        f.write("not a click file")
    raw = raw_clicks(spark, root)
    rows = sorted((r["seq"], r["userid"], r["eventtimestamp"]) for r in raw.collect())
    assert rows == [(0, "u1", 1), (1, "u2", 2), (2, "u1", 3)]


def test_missing_platform_reads_null_and_extra_columns_drop(spark):
    root = tempfile.mkdtemp(prefix="run-")
    df = spark.createDataFrame([("u1", 1, "", "https://a.example", "x")], "userid string, eventtimestamp bigint, referrerurl string, targeturl string, extra string")
    df.write.parquet(os.path.join(root, "clicks"))
    raw = raw_clicks(spark, os.path.join(root, "clicks"))
    assert raw.columns == ["userid", "eventtimestamp", "referrerurl", "targeturl", "platform", "seq"]
    assert raw.first()["platform"] is None


def test_mistyped_column_fails_before_reading(spark):
    root = tempfile.mkdtemp(prefix="run-")
    df = spark.createDataFrame([("u1", "1", "", "https://a.example")], "userid string, eventtimestamp string, referrerurl string, targeturl string")
    df.write.parquet(os.path.join(root, "clicks"))
    with pytest.raises(ClickSchemaError):
        raw_clicks(spark, os.path.join(root, "clicks"))


def test_journey_lists_round_trip(spark):
    root = tempfile.mkdtemp(prefix="run-")
    # Made-up journeys whose list entries hold commas, brackets and quotes.
    tricky = [("u1", 0, 0, 5, [], ["a,b", "[x]", "'q'", '"dq"', ""], ["h,1", "[h]"])]
    df = spark.createDataFrame(
        tricky,
        "userid string, session_no bigint, subsession_no bigint, duration bigint, platforms array<string>, url_list array<string>, host_list array<string>",
    )
    store = TableStore(spark, root)
    store.write(df, "journeys")
    back = read_journeys(spark, store.latest_path("journeys")).first()
    assert back["platforms"] == [] and back["url_list"] == ["a,b", "[x]", "'q'", '"dq"', ""]
    assert back["document"].endswith(".parquet")


def test_rerun_replaces_visible_output(spark):
    root = tempfile.mkdtemp(prefix="run-")
    store = TableStore(spark, root)
    store.write(spark.range(3), "t")
    store.write(spark.range(5), "t")
    assert store.read("t").count() == 5


def test_valid_clicks_drop_rows_missing_user_time_or_target(spark):
    rows = [("u", 1, None, "t", None), (None, 1, "", "t", "x"), ("u", None, "", "t", "x"), ("u", 1, "", None, "x")]
    df = spark.createDataFrame(rows, COLUMNS).withColumn("seq", F.monotonically_increasing_id())
    assert valid_clicks(df).count() == 1


def test_clicks_of_a_file_do_not_meet_in_one_task(spark, tmp_path):
    row = "'u' AS userid, id AS eventtimestamp, '' AS referrerurl, 'https://a.example' AS targeturl, 'app' AS platform"
    spark.range(20).selectExpr(*row.split(", ")).repartition(3).write.parquet(f"{tmp_path}/clicks")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were many files
    try:
        loaded = raw_clicks(spark, f"{tmp_path}/clicks")
        plan = loaded._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(r.seq for r in loaded.collect()) == list(range(20))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
