"""Spark session and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(app: str = "clicktrail", cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for scripts and tests.

    On a cluster, build the session with the cluster's own settings instead;
    the jobs only need ``spark.checkpoint.dir`` to name a shared folder.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not shared_dir(spark, required=False):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode (one machine, so a local
    folder is shared by every task), a fresh folder under the system
    temporary directory is used and recorded on the session.  On a cluster
    an unset folder is an error.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and required:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; the jobs stage intermediate tables "
                "in that shared folder"
            )
        import tempfile

        value = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", value)
        spark.sparkContext.setCheckpointDir(value)
    return value


def new_workdir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, inside the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/clicktrail/{job}/{uuid.uuid4().hex}"
