"""Reading the register's tables from a folder of Parquet files.

A tables folder holds one Parquet file or folder per table, named
``<table>.parquet``: ``address_dumps`` (every delivered dump line, tagged with
its ``file_id``), ``dump_files`` (the delivery manifest) and ``change_log`` (the
store's change events, with a ``day`` column).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ADDRESS_DUMPS = "address_dumps"
DUMP_FILES = "dump_files"
CHANGE_LOG = "change_log"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ADDRESS_DUMPS)


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DUMP_FILES)


def change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CHANGE_LOG)


def as_day(value: str | dt.date | dt.datetime) -> dt.date:
    """Parse an ISO day (``YYYY-MM-DD``); anything else is an error, not a silent NULL."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    try:
        return dt.date.fromisoformat(str(value))
    except ValueError as exc:
        raise ValueError(f"not an ISO day (YYYY-MM-DD): {value!r}") from exc


def day_literal(value: str | dt.date) -> F.Column:
    return F.lit(as_day(value))
