"""Reading raw click files.

The raw log is a folder (or a single file) of Parquet files, possibly nested.
Every file whose name ends in ``parquet`` is read.  Each of them must hold the
required columns, and every row
gets ``seq``: its 0-based position in the whole input, with files taken in
path order and rows in file order.  ``seq`` is the tie-break of a user's
timeline, so equal timestamps still have one fixed order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.config import PLATFORM, REFERRER, SEQ, TARGET, TIME, USER

REQUIRED = {
    USER: T.StringType(),
    TIME: T.LongType(),
    REFERRER: T.StringType(),
    TARGET: T.StringType(),
}
OPTIONAL = {PLATFORM: T.StringType()}

#: What a required column reads as in a file that lacks it.
ABSENT = {T.StringType(): "\x01absent", T.LongType(): -(2**63) + 1}


def _field(name: str, dtype: T.DataType) -> T.StructField:
    quote = "'" if dtype == T.StringType() else ""
    default = {"EXISTS_DEFAULT": f"{quote}{ABSENT[dtype]}{quote}"} if name in REQUIRED else None
    return T.StructField(name, dtype, True, default)


#: Spark fills a column that a file lacks with the default named here.
CLICK_SCHEMA = T.StructType([_field(name, dtype) for name, dtype in (REQUIRED | OPTIONAL).items()])


class ClickSchemaError(ValueError):
    """A required click column is missing or has the wrong type."""


def file_options(reader):
    """Read every Parquet file of a folder, nested ones included."""
    return reader.option("pathGlobFilter", "*parquet").option("recursiveFileLookup", "true")


def click_columns() -> list[Column]:
    """The five click columns; a file without a required one fails the job."""

    def present(name: str, dtype: T.DataType) -> Column:
        missing = F.raise_error(F.concat(F.lit(f"missing column {name} in "), F.col("_metadata.file_path")))
        return F.when(F.col(name) == ABSENT[dtype], missing).otherwise(F.col(name)).alias(name)

    return [*[present(name, dtype) for name, dtype in REQUIRED.items()], *map(F.col, OPTIONAL)]


def check_schema(schema: T.StructType) -> None:
    """Fail unless the required columns exist with the required types."""
    fields = {f.name: f.dataType for f in schema.fields}
    problems = []
    for name, dtype in REQUIRED.items():
        if name not in fields:
            problems.append(f"missing column {name}")
        elif fields[name] != dtype:
            problems.append(f"column {name} is {fields[name].simpleString()}, not {dtype.simpleString()}")
    for name, dtype in OPTIONAL.items():
        if name in fields and fields[name] != dtype:
            problems.append(f"column {name} is {fields[name].simpleString()}, not {dtype.simpleString()}")
    if problems:
        raise ClickSchemaError("; ".join(problems))


def file_starts(per_file: DataFrame) -> DataFrame:
    """``file, rows`` -> ``file, start``: the rows of all files before it, in
    path order."""
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return per_file.select("file", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))


def raw_clicks(spark: SparkSession, path: str) -> DataFrame:
    """All raw rows with ``seq``, unvalidated, in the five click columns.

    Types are checked first, from the footers. A file without a required
    column fails the job when it is read; a missing ``platform`` reads as null
    and extra columns are dropped.
    """
    check_schema(file_options(spark.read).option("mergeSchema", "true").parquet(path).schema)
    df = file_options(spark.read).schema(CLICK_SCHEMA).parquet(path)
    file, row = F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index")
    if len(df.inputFiles()) == 1:  # its schema is the one checked above
        return df.select(USER, TIME, REFERRER, TARGET, PLATFORM, row.alias(SEQ))
    # One row per file, so the running sum over them stays small and every
    # task gets it: the clicks of a file must not meet in one task.
    starts = file_starts(df.groupBy(file).agg(F.count(F.lit(1)).alias("rows")))
    return df.select(*click_columns(), file, row.alias("row")).join(F.broadcast(starts), "file").select(
        USER, TIME, REFERRER, TARGET, PLATFORM, (F.col("start") + F.col("row")).alias(SEQ)
    )


def reject_reason() -> Column:
    """First failing validity check of a raw row, or null for a valid row."""
    return (
        F.when(F.col(USER).isNull(), F.lit("null_userid"))
        .when(F.col(TIME).isNull(), F.lit("null_eventtimestamp"))
        .when(F.col(TARGET).isNull(), F.lit("null_targeturl"))
    )


def valid_clicks(raw: DataFrame) -> DataFrame:
    """Rows whose user, time and target are all present; values unchanged."""
    return raw.where(F.col(USER).isNotNull() & F.col(TIME).isNotNull() & F.col(TARGET).isNotNull())


def rejected_clicks(raw: DataFrame) -> DataFrame:
    """Rows a load rejects, each with the first failing check as ``reason``."""
    return raw.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull()).select(
        SEQ, USER, TIME, REFERRER, TARGET, PLATFORM, "reason"
    )
