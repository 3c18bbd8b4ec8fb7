"""Writing derived tables.

Two kinds of writes:

* ``stage``: an intermediate table of one run, written once under the run's
  own folder and read back, so later steps read columnar files (with column
  pruning) instead of recomputing a long lineage.  A lost executor then
  costs at most the current step.
* ``TableStore``: the tables a job publishes.  Each run writes a new folder
  ``<root>/<name>/runs/<run-id>`` and then appends its id to
  ``<root>/<name>/commits``; readers take the newest committed run.  A
  rerun therefore replaces the visible output without deleting anything,
  and a run that stops half-way is never seen.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stage(df: DataFrame, workdir: str, name: str) -> DataFrame:
    """Write ``df`` under the run's folder and return it read back."""
    path = f"{workdir.rstrip('/')}/{name}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one if there is no such folder yet.

    Any other failure to read is raised: taking it for a missing table would
    make a job do committed work again.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def new_run_id() -> str:
    """Run ids sort in the order the runs started (nanosecond clock first)."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


MARKERS = "run_id string, path string, committed_ns long"


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self, name: str) -> str:
        return f"{self.root}/{name}/commits"

    def write(self, df: DataFrame, name: str, run_id: str | None = None) -> str:
        """Write one run; every attempt gets a fresh folder, so a retry after
        a stop needs no clean-up, and the commit marker names the folder."""
        run_id = run_id or new_run_id()
        path = f"{self.root}/{name}/runs/{run_id}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        marker = self.spark.createDataFrame(
            [(run_id, path, time.time_ns())], MARKERS
        )
        marker.coalesce(1).write.mode("append").parquet(self._commits(name))
        return path

    def _markers(self, name: str) -> DataFrame:
        # A run committed twice (a retry) counts once, with its newest attempt.
        commits = read_if_written(self.spark, self._commits(name), MARKERS)
        return commits.groupBy("run_id").agg(F.max_by("path", "committed_ns").alias("path"))

    def latest(self, name: str) -> tuple[str, str] | None:
        """Run id and folder of the newest committed run."""
        row = self._markers(name).orderBy(F.desc("run_id")).first()
        return (row.run_id, row.path) if row else None

    def latest_path(self, name: str) -> str | None:
        found = self.latest(name)
        return found[1] if found else None

    def read(self, name: str) -> DataFrame:
        path = self.latest_path(name)
        if path is None:
            raise FileNotFoundError(f"no committed run of {name} under {self.root}")
        return self.spark.read.parquet(path)

    def committed_paths(self, name: str) -> list[str]:
        return [r["path"] for r in self._markers(name).orderBy("run_id").collect()]
