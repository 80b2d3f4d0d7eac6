"""The change log on disk: one Parquet folder per day, ``<root>/day=YYYY-MM-DD``.

Days are written one folder at a time, directly into the day's folder and
without the ``day`` column, so that replacing a day touches no other day, and a
day with no events still leaves a schema-only file that records it as ingested.
Readers get ``day`` back as a date from the folder name, and a day filter
becomes a partition filter that skips the other folders.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdelta.functions.columns import DAY, HASH, OPERATION, qcols
from snapdelta.sources.tables import as_day

DAY_PREFIX = f"{DAY}="


def log_schema(payload: Sequence[str]) -> T.StructType:
    fields = [T.StructField(c, T.StringType()) for c in payload]
    fields += [T.StructField(HASH, T.StringType()), T.StructField(OPERATION, T.StringType()), T.StructField(DAY, T.DateType())]
    return T.StructType(fields)


def day_path(root: str, day: str | dt.date) -> str:
    return os.path.join(root, f"{DAY_PREFIX}{as_day(day).isoformat()}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the cluster's file system (replacing it)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or ``None`` if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_whole_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file that appears under its name only once it is complete."""
    unfinished = os.path.join(os.path.dirname(path), f"_{os.path.basename(path)}")
    write_text(spark, unfinished, text)
    fs, p = _fs(spark, unfinished)
    if not fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)):
        raise FileExistsError(path)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in ``folder``; none if it doesn't exist."""
    fs, p = _fs(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def numbered_folders(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers of the folders in ``root`` named ``prefix`` and a number, ascending."""
    names = file_names(spark, root)
    return sorted(int(name.removeprefix(prefix)) for name in names if name.startswith(prefix) and name.removeprefix(prefix).isdigit())


def logged_days(spark: SparkSession, root: str) -> list[dt.date]:
    """Days recorded in the log, from its folder names (empty days included), ascending."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    days = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(DAY_PREFIX):
            days.append(as_day(name[len(DAY_PREFIX):]))
    return sorted(days)


def read_log(spark: SparkSession, root: str, payload: Sequence[str] | None = None) -> DataFrame:
    """The whole log with ``day`` as a date. A missing log is an error.

    With ``payload`` the schema is given, so no footer has to be read to plan.
    """
    if not path_exists(spark, root):
        raise FileNotFoundError(f"no change log at {root}")
    reader = spark.read.option("basePath", root)
    if payload is not None:
        reader = reader.schema(log_schema(payload))
    return reader.parquet(root)


def write_day(events: DataFrame, root: str, day: str | dt.date) -> None:
    """Replace the folder of one day with ``events`` (which may be empty); other days are untouched."""
    cols = [c for c in events.columns if c != DAY]
    events.select(*qcols(cols)).write.mode("overwrite").parquet(day_path(root, day))


def write_days(log: DataFrame, root: str, rebalance: bool = True) -> None:
    """Write events of several days, replacing exactly the days present in ``log``.

    A rebalance before the write keeps files of similar size even when one day
    (a baseline, say) holds most of the rows. Events read from such files need no
    other one.
    """
    (
        (log.hint("rebalance", DAY) if rebalance else log)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY)
        .parquet(root)
    )


def day_column(day: str | dt.date) -> F.Column:
    return F.lit(as_day(day)).alias(DAY)
