"""Reports on the latest snapshot: totals, departments, top ten and summaries.

The input is the snapshot of the latest dump day (or of ``day`` if given): the
newest file per shard, one row per key with the smallest fingerprint. Departments
are the first two characters of the commune code; a NULL code is a group of its
own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.functions.codes import DEPARTMENT, department, department_overseas
from snapdelta.functions.columns import ADDRESS_KEY, ADDRESS_PAYLOAD, COMMUNE_CODE, DAY, HASH, OPERATION
from snapdelta.operators import replay as rp
from snapdelta.operators import report as rep
from snapdelta.operators.snapshots import snapshot
from snapdelta.plans import sql_text as q
from snapdelta.sources import tables

AS_OF_DAY = dt.date(2025, 2, 26)
TOP = 10


def _latest(spark: SparkSession, tables_dir: str, day=None, columns=ADDRESS_PAYLOAD) -> DataFrame:
    return snapshot(tables.dumps(spark, tables_dir), tables.manifest(spark, tables_dir), day, keep=columns).select(*columns)


def _counts(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    return rep.code_counts(_latest(spark, tables_dir, day, [COMMUNE_CODE]), COMMUNE_CODE)


def with_department(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Every address of the snapshot with its department code."""
    return _latest(spark, tables_dir, day).withColumn(DEPARTMENT, department(COMMUNE_CODE))


def department_stats(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Addresses and distinct communes per department."""
    return rep.group_stats(_counts(spark, tables_dir, day), COMMUNE_CODE)


def overseas_department_stats(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Department statistics with the three-character overseas departments kept apart."""
    return rep.department_stats(_latest(spark, tables_dir, day, [COMMUNE_CODE]), COMMUNE_CODE, department_overseas(COMMUNE_CODE))


def department_summary(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Number of departments and the mean, minimum and maximum addresses per department."""
    return rep.summary(department_stats(spark, tables_dir, day))


def formatted_summary(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """The department summary as print-ready text (rounded half to even, thousands separators)."""
    return rep.formatted(department_summary(spark, tables_dir, day))


def top_departments(spark: SparkSession, tables_dir: str, day=None, k: int = TOP) -> DataFrame:
    """The ``k`` departments with most addresses, ranked."""
    return rep.top_groups(department_stats(spark, tables_dir, day), k)


def sorted_departments(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """All department statistics with their position in ascending department order."""
    return rep.sorted_groups(department_stats(spark, tables_dir, day))


def distinct_communes(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Number of distinct commune codes, NULL counting as one."""
    return rep.totals(_counts(spark, tables_dir, day), COMMUNE_CODE).select(rep.COMMUNES)


def latest_report(spark: SparkSession, tables_dir: str, day=None, k: int = TOP) -> DataFrame:
    """Totals, the ``k`` largest departments and the summary over all departments, as one row."""
    return rep.report(_counts(spark, tables_dir, day), COMMUNE_CODE, k)


def department_stats_as_of(spark: SparkSession, tables_dir: str, day=AS_OF_DAY) -> DataFrame:
    """Department statistics of the table as it stood on ``day``, rebuilt from the change log."""
    state = rp.as_of(tables.change_log(spark, tables_dir), day, ADDRESS_KEY, ADDRESS_PAYLOAD)
    return rep.department_stats(state, COMMUNE_CODE)


def report_as_of(spark: SparkSession, tables_dir: str, day=AS_OF_DAY, k: int = TOP) -> DataFrame:
    """The full report (totals, top ``k`` departments, summary) on the table as it stood on ``day``, from the log."""
    state = rp.as_of(tables.change_log(spark, tables_dir), day, ADDRESS_KEY, ADDRESS_PAYLOAD)
    return rep.report(rep.code_counts(state, COMMUNE_CODE), COMMUNE_CODE, k)


def stage_row_counts(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Rows at each stage, as one row: delivered lines, snapshot addresses, stored events, rebuilt table.

    The four counts are tagged and folded by one aggregation instead of
    joining four one-row results.
    """
    dumps = tables.dumps(spark, tables_dir)
    events = tables.change_log(spark, tables_dir)
    parts = [
        dumps.select(F.lit("dump_rows").alias("stage")),
        _latest(spark, tables_dir, day, []).select(F.lit("addresses").alias("stage")),
        events.select(F.lit("log_events").alias("stage")),
        rp.replay_keyed(events.select(*ADDRESS_KEY, HASH, OPERATION, DAY), ADDRESS_KEY).select(F.lit("rebuilt_rows").alias("stage")),
    ]
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    names = ("dump_rows", "addresses", "log_events", "rebuilt_rows")
    return tagged.agg(*[F.count_if(F.col("stage") == n).alias(n) for n in names])


# Expected results as DuckDB SQL, on the latest day.
_SNAP = f"SELECT {q.PAYLOAD} FROM ({q.snapshot(q.LAST_DAY)})"
_STATS = (
    f"SELECT substring(commune_insee, 1, 2) AS departement, count(*)::BIGINT AS addresses, "
    f"count(DISTINCT commune_insee)::BIGINT AS communes FROM ({_SNAP}) GROUP BY 1"
)
WITH_DEPARTMENT_SQL = f"SELECT *, substring(commune_insee, 1, 2) AS departement FROM ({_SNAP})"
DEPARTMENT_STATS_SQL = _STATS
OVERSEAS_DEPARTMENT_STATS_SQL = (
    "SELECT CASE WHEN starts_with(commune_insee, '97') THEN substring(commune_insee, 1, 3) ELSE substring(commune_insee, 1, 2) END "
    f"AS departement, count(*)::BIGINT AS addresses, count(DISTINCT commune_insee)::BIGINT AS communes FROM ({_SNAP}) GROUP BY 1"
)
DEPARTMENT_SUMMARY_SQL = (
    "SELECT count(*)::BIGINT AS departments, avg(addresses)::DOUBLE AS avg_addresses, min(addresses)::BIGINT AS min_addresses, "
    f"max(addresses)::BIGINT AS max_addresses FROM ({_STATS})"
)
FORMATTED_SUMMARY_SQL = (
    "SELECT departments, format('{:,}', round_even(avg_addresses, 0)::BIGINT) AS avg_addresses, "
    "format('{:,}', min_addresses) AS min_addresses, format('{:,}', max_addresses) AS max_addresses "
    f"FROM ({DEPARTMENT_SUMMARY_SQL})"
)
TOP_DEPARTMENTS_SQL = (
    "SELECT row_number() OVER (ORDER BY addresses DESC, departement ASC NULLS FIRST)::INTEGER AS rank, departement, addresses, communes "
    f"FROM ({_STATS}) ORDER BY addresses DESC, departement ASC NULLS FIRST LIMIT 10"
)
SORTED_DEPARTMENTS_SQL = (
    "SELECT row_number() OVER (ORDER BY departement ASC NULLS FIRST)::INTEGER AS position, departement, addresses, communes "
    f"FROM ({_STATS})"
)
DISTINCT_COMMUNES_SQL = f"SELECT count(DISTINCT coalesce(commune_insee, '<null>'))::BIGINT AS communes FROM ({_SNAP})"
def _report_sql(snap: str) -> str:
    stats = (
        "SELECT substring(commune_insee, 1, 2) AS departement, count(*)::BIGINT AS addresses, "
        f"count(DISTINCT commune_insee)::BIGINT AS communes FROM ({snap}) GROUP BY 1"
    )
    return (
        f"SELECT (SELECT count(*) FROM ({snap}))::BIGINT AS addresses, "
        f"(SELECT count(*) FROM (SELECT DISTINCT commune_insee FROM ({snap})))::BIGINT AS communes, "
        "count(*)::BIGINT AS departments, avg(addresses)::DOUBLE AS avg_addresses, min(addresses)::BIGINT AS min_addresses, "
        "max(addresses)::BIGINT AS max_addresses, "
        "list({'departement': departement, 'addresses': addresses, 'communes': communes} "
        "ORDER BY addresses DESC, departement ASC NULLS FIRST)[1:10] AS top_departments "
        f"FROM ({stats})"
    )


LATEST_REPORT_SQL = _report_sql(_SNAP)
REPORT_AS_OF_SQL = _report_sql(q.replay("day <= DATE '2025-02-26'"))
DEPARTMENT_STATS_AS_OF_SQL = (
    "SELECT substring(commune_insee, 1, 2) AS departement, count(*)::BIGINT AS addresses, "
    f"count(DISTINCT commune_insee)::BIGINT AS communes FROM ({q.replay("day <= DATE '2025-02-26'")}) GROUP BY 1"
)
STAGE_ROW_COUNTS_SQL = (
    f"SELECT (SELECT count(*) FROM address_dumps)::BIGINT AS dump_rows, (SELECT count(*) FROM ({_SNAP}))::BIGINT AS addresses, "
    f"(SELECT count(*) FROM change_log)::BIGINT AS log_events, (SELECT count(*) FROM ({q.replay()}))::BIGINT AS rebuilt_rows"
)
