"""Per-user tables kept current batch by batch.

Every result of the journey and visit jobs depends only on one user's
clicks.  So each batch of new clicks

1. is appended to the log, stored by a hash bucket of the user; rejected rows
   go to a bucket of their own, the quarantine;
2. has the derived table recomputed for exactly the users it touches, from
   their whole history; only the buckets they fall in are read;
3. is committed by one row that names the batch and its folders.

A user's current rows are those of the newest batch that touched the user.
Each attempt writes to fresh folders and readers only look at committed ones:
a job that stops anywhere leaves either all of a batch or nothing, and a batch
that comes again is skipped.

Files may arrive in any order, so a click is stored with its position (source,
file and row), which orders it among equal times.  ``numbered`` turns
positions into the ``seq`` that one load of all files would give.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.config import CLICK_COLUMNS, DEFAULT, SEQ, TIME, USER
from clicktrail.operators.timeline import CHUNK, WHOLE, with_chunk
from clicktrail.sources.clicks import click_columns, file_starts, reject_reason
from clicktrail.sources.store import read_if_written

CLICKS = (
    "userid string, eventtimestamp long, referrerurl string, targeturl string, platform string, "
    "seq struct<source: int, file: string, row: long>"
)
COMMITS = "batch long, folder string"
QUARANTINE = -1


def positioned(clicks: DataFrame, source: int = 0) -> DataFrame:
    """Raw clicks read from files, with their position as ``seq``."""
    place = F.struct(
        F.lit(source).alias("source"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
    )
    return clicks.select(*click_columns(), place.alias(SEQ))


class BucketedTable:
    """A click log and, if ``derive`` is given, the table derived from it.

    A derived table that keeps ``seq`` needs positions, since files that come
    later change the numbers. Without ``keeps_seq``, ``derive`` gets clicks with
    their ``seq`` as a plain number, which is less to move and sort.

    ``derive`` is given clicks with their ``chunk``. Busy users (see ``Settings``,
    whose ``slices`` are taken here) are derived apart from all others, so that
    only their few clicks are read again for summaries of their slices.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        derive: Callable[[DataFrame], DataFrame] | None = None,
        buckets: int = 64,
        keeps_seq: bool = True,
        slices: tuple[int, int] = DEFAULT.slices,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.derive = derive
        self.buckets = buckets
        self.keeps_seq = keeps_seq
        self.chunk_seconds, self.whole_rows = slices

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(USER), F.lit(self.buckets)).cast("int")

    def committed(self) -> dict[int, str]:
        """Batches with their folders, in order; one of each if committed twice."""
        rows = read_if_written(self.spark, f"{self.root}/commits", COMMITS).collect()
        return dict(sorted((r.batch, r.folder) for r in rows))

    def _write(self, df: DataFrame, kind: str, folder: str, *by: str) -> None:
        df.write.option("compression", "zstd").partitionBy(*by).parquet(f"{self.root}/{kind}/part={folder}")

    def _read(self, kind: str, schema: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/{kind}")
        return reader.parquet(*[f"{self.root}/{kind}/part={f}" for f in folders]).drop("part")

    def _log(self, folders: list[str], wanted: Column) -> DataFrame:
        return self._read("log", f"{CLICKS}, bucket int", folders).where(wanted).drop("bucket")

    def apply(self, raw: DataFrame, batch: int) -> bool:
        """Apply one batch of raw clicks (see ``positioned``); False if it was
        committed before."""
        done = self.committed()
        if batch in done:
            return False
        folder = f"batch-{batch}-{uuid.uuid4().hex}"
        bucket = F.when(reject_reason().isNotNull(), QUARANTINE).otherwise(self._bucket())
        self._write(raw.withColumn("bucket", bucket), "log", folder, "bucket")
        new = self._read("log", f"{CLICKS}, bucket int", [folder])
        self._write(new.groupBy("seq.source", "seq.file").agg(F.count(F.lit(1)).alias("rows")), "files", folder)
        if self.derive:
            clicks = new.where(F.col("bucket") != QUARANTINE)
            self._write(clicks.select(USER, "bucket", F.lit(batch).cast("long").alias("batch")).distinct(), "users", folder)
            users = self._read("users", "userid string, bucket int, batch long", [folder])
            history = self._history(users, [*done.values(), folder])
            derived = reduce(DataFrame.unionByName, map(self.derive, history))
            self._write(derived.withColumn("batch", F.lit(batch).cast("long")), "out", folder)
        commit = self.spark.createDataFrame([(batch, folder)], COMMITS)
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        return True

    def _history(self, users: DataFrame, folders: list[str]) -> list[DataFrame]:
        """All clicks of the users that the newest of ``folders`` touches: those
        of users who stay whole and, if there are any, those of busy users."""
        first = len(folders) == 1  # its users are all users
        wanted = F.col("bucket") != QUARANTINE
        if not first:
            wanted = F.col("bucket").isin([r.bucket for r in users.select("bucket").distinct().collect()])

        def clicks(wanted: Column) -> DataFrame:
            log = self._log(folders, wanted)
            return log if self.keeps_seq else self._numbered(log, folders)

        # At most one user for every ``whole_rows`` clicks is busy.
        counts = self._log(folders, wanted).groupBy(USER).agg(F.count(F.lit(1)).alias("rows"))
        busy = counts.where(F.col("rows") > self.whole_rows).select(USER, self._bucket().alias("in_bucket"))
        busy = busy.join(users, USER, "left").select(USER, "in_bucket", F.col("batch").isNotNull().alias("touched")).collect()
        whole = clicks(wanted & ~F.col(USER).isin([r[USER] for r in busy]))
        if not first:
            whole = whole.join(users.select(USER), USER, "left_semi")
        # Moved here, before ``derive`` adds copies of URLs.
        whole = whole.repartition(USER).withColumn(CHUNK, F.lit(WHOLE))
        touched = [r for r in busy if r.touched]
        if not touched:
            return [whole]
        theirs = F.col("bucket").isin([r.in_bucket for r in touched]) & F.col(USER).isin([r[USER] for r in touched])
        return [whole, with_chunk(clicks(theirs), TIME, self.chunk_seconds)]

    def clicks(self) -> DataFrame:
        """All valid clicks."""
        return self._log(list(self.committed().values()), F.col("bucket") != QUARANTINE)

    def quarantine(self) -> DataFrame:
        """All rejected rows, each with its ``reason``."""
        rejected = self._log(list(self.committed().values()), F.col("bucket") == QUARANTINE)
        return self.numbered(rejected).select(SEQ, *CLICK_COLUMNS, reject_reason().alias("reason"))

    def current(self) -> DataFrame:
        """The derived table: each user's rows from the newest batch that
        touched the user."""
        folders = list(self.committed().values())
        schema = self.derive(self.spark.createDataFrame([], CLICKS)).withColumn("batch", F.lit(0).cast("long")).schema
        newest = self._read("out", schema, folders[-1:]).drop("batch")
        if len(folders) < 2:
            return newest
        users = self._read("users", "userid string, bucket int, batch long", folders[1:])
        later = users.groupBy(F.col(USER).alias("_user")).agg(F.max("batch").alias("_batch"))
        replaced = (F.col(USER) == F.col("_user")) & (F.col("batch") < F.col("_batch"))
        kept = self._read("out", schema, folders[:-1]).join(later, replaced, "left_anti")
        return kept.drop("batch").unionByName(newest)

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Replace positions by the row number over all files in path order."""
        return self._numbered(rows, list(self.committed().values()))

    def _numbered(self, rows: DataFrame, folders: list[str]) -> DataFrame:
        files = self._read("files", "source int, file string, rows long", folders)
        starts = file_starts(files.select(F.struct("source", "file").alias("file"), "rows"))
        place = F.struct(F.col(f"{SEQ}.source"), F.col(f"{SEQ}.file"))
        return rows.join(F.broadcast(starts), place == starts.file).withColumn(SEQ, F.col("start") + F.col(f"{SEQ}.row")).drop("file", "start")
