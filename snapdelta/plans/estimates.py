"""Approximate statistics over the delivered dumps.

Distinct counts use HyperLogLog++ sketches and quantiles Greenwald-Khanna
sketches (see :mod:`snapdelta.operators.estimates`); their error stays within
5% for distinct counts and 1% of rank for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.functions.codes import DEPARTMENT, department
from snapdelta.functions.columns import ADDRESS_KEY, COMMUNE_CODE, DUMP_DAY
from snapdelta.operators import estimates as est
from snapdelta.operators.snapshots import snapshot
from snapdelta.sources import tables
from snapdelta.sources.deliveries import all_day_rows

# Smallest share of all delivered rows for a commune to be reported.
MIN_SHARE = 0.01


def distinct_keys_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-NULL keys delivered for each day (newest file per shard)."""
    rows = all_day_rows(tables.dumps(spark, tables_dir), tables.manifest(spark, tables_dir))
    return est.distinct_per_group(rows, F.col(DUMP_DAY), ADDRESS_KEY[0], "distinct_keys")


def distinct_communes_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct communes per department over every delivered row (0 for the NULL group)."""
    dumps = tables.dumps(spark, tables_dir)
    return est.distinct_per_group(dumps, department(COMMUNE_CODE).alias(DEPARTMENT), COMMUNE_CODE, "communes")


def large_communes(spark: SparkSession, tables_dir: str, at_least: float = MIN_SHARE) -> DataFrame:
    """Communes holding at least ``at_least`` of all delivered rows, with their share."""
    return est.shares(tables.dumps(spark, tables_dir), COMMUNE_CODE, at_least)


def commune_size_quantiles(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Median and 90th percentile of addresses per commune, within each department of the latest snapshot."""
    latest = snapshot(tables.dumps(spark, tables_dir), tables.manifest(spark, tables_dir), day, keep=[COMMUNE_CODE])
    per_commune = latest.groupBy(department(COMMUNE_CODE).alias(DEPARTMENT), COMMUNE_CODE).agg(F.count("*").alias("n"))
    return est.quantiles_per_group(per_commune, DEPARTMENT, "n", (0.5, 0.9), ("p50", "p90"))
