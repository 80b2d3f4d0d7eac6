"""Jobs that keep a long-lived change log correct and cheap to replay.

``repair_log`` works on a copy of the tables folder's ``change_log``. The others first
build a log from every delivered dump, as a store that has run for a while would hold it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.functions.columns import ADDRESS_PAYLOAD, DUMP_DAY, FILE_ID
from snapdelta.plans import sql_text as q
from snapdelta.plans.store import ChangeStore
from snapdelta.sources import tables
from snapdelta.sources.deliveries import latest_files
from snapdelta.sources.workspace import scratch

COMPACTION_DAY, LAST_DAY_BEFORE_COMPACTION = dt.date(2025, 3, 10), dt.date(2025, 3, 12)
THINNED_BEFORE = dt.date(2025, 3, 14)


def integrate_dump_days(
    store: ChangeStore, tables_dir: str, since: dt.date | None = None, until: dt.date | None = None
) -> list[dt.date]:
    """Integrate the newest files of each dump day (between ``since`` and ``until``) in the order of the days."""
    files = tables.manifest(store.spark, tables_dir)
    if since:
        files = files.where(F.col(DUMP_DAY) >= F.lit(since))
    if until:
        files = files.where(F.col(DUMP_DAY) <= F.lit(until))
    newest = latest_files(files).select(FILE_ID, DUMP_DAY)
    days = [r[0] for r in newest.select(DUMP_DAY).distinct().collect()]
    return store.integrate_days(tables.dumps(store.spark, tables_dir).join(newest, FILE_ID), days)


def repair_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the change log so that a key has at most one event a day and each event is a real change."""
    store = ChangeStore(spark, scratch(spark, "repair"))
    store.adopt_log(tables.change_log(spark, tables_dir))
    return store.repair()


def thin_log(spark: SparkSession, tables_dir: str, before=THINNED_BEFORE) -> DataFrame:
    """Thin a store's log to the last logged day of each week before ``before``; returns the thinned log."""
    store = ChangeStore(spark, scratch(spark, "thin"))
    integrate_dump_days(store, tables_dir)
    return store.thin(before)


def compact_between_days(
    spark: SparkSession, tables_dir: str, cutoff=COMPACTION_DAY, last_day=LAST_DAY_BEFORE_COMPACTION
) -> DataFrame:
    """Compact a store's log in the middle of its life, then go on integrating from a newly opened store.

    Days up to ``last_day`` are integrated before the compaction, the others after it.
    Returns the log read back at the end.
    """
    root = scratch(spark, "compact-swap")
    store = ChangeStore(spark, root)
    integrate_dump_days(store, tables_dir, until=last_day)
    store.compact(cutoff)
    reopened = ChangeStore(spark, root)
    integrate_dump_days(reopened, tables_dir, since=last_day + dt.timedelta(days=1))
    return reopened.log()


# Expected results as DuckDB SQL, for the default days.
_DECIDING = (
    f"SELECT * FROM (SELECT {q.PAYLOAD}, operation, day, {q.STRICT_FP} AS hash_value FROM change_log) "
    "QUALIFY row_number() OVER (PARTITION BY cle_interop, day ORDER BY hash_value, operation = 'DELETE') = 1"
)
_BEFORE = ", ".join(f"lag({c}) OVER k AS before_{c}" for c in [*ADDRESS_PAYLOAD, "hash_value", "operation"])
_EVENT_ROW = ", ".join(f"CASE WHEN operation = 'DELETE' THEN before_{c} ELSE {c} END AS {c}" for c in [*ADDRESS_PAYLOAD, "hash_value"])
REPAIR_LOG_SQL = (
    f"WITH d AS ({_DECIDING}), p AS (SELECT *, {_BEFORE} FROM d WINDOW k AS (PARTITION BY cle_interop ORDER BY day)), "
    "s AS (SELECT *, operation <> 'DELETE' AS present, coalesce(before_operation <> 'DELETE', false) AS was_present FROM p) "
    f"SELECT {_EVENT_ROW}, CASE WHEN NOT was_present THEN 'INSERT' WHEN NOT present THEN 'DELETE' ELSE 'UPDATE' END AS operation, day "
    "FROM s WHERE present <> was_present OR (present AND hash_value <> before_hash_value)"
)
_DUMP_DAYS = "SELECT DISTINCT dump_day AS day FROM dump_files"
THIN_LOG_SQL = q.day_log(
    f"SELECT day FROM ({_DUMP_DAYS}) WHERE day >= DATE '2025-03-14' UNION ALL "
    f"SELECT max(day) FROM ({_DUMP_DAYS}) WHERE day < DATE '2025-03-14' GROUP BY date_trunc('week', day)",
    q.ALL_SNAPSHOTS,
)
COMPACT_BETWEEN_DAYS_SQL = q.day_log(f"SELECT day FROM ({_DUMP_DAYS}) WHERE day >= DATE '2025-03-10'", q.ALL_SNAPSHOTS)
