"""Jobs over the stored change log: time travel, history and audits.

They read ``change_log`` (payload, ``hash_value``, ``operation``, ``day``) from
a tables folder. Jobs that write (exports, compaction, de-duplication) work on
a store created in the session's shared folder that adopts that log.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.functions.columns import ADDRESS_KEY, ADDRESS_PAYLOAD, DAY, DELETE, HASH, INSERT, OPERATION, UPDATE
from snapdelta.operators import replay as rp
from snapdelta.operators.diff import diff_keyed
from snapdelta.plans import sql_text as q
from snapdelta.plans.store import ChangeStore
from snapdelta.sources import tables
from snapdelta.sources.snapshot_files import check_outside
from snapdelta.sources.workspace import scratch

log = logging.getLogger(__name__)

FILTER_DAY = dt.date(2025, 2, 21)
LAST_LOG_DAY = dt.date(2025, 2, 26)
EXPORT_DAY = dt.date(2025, 2, 24)
COMPACTION_CUTOFF = dt.date(2025, 2, 22)
DIFF_FROM, DIFF_TO = dt.date(2025, 2, 18), dt.date(2025, 2, 25)

_LOG_COLUMNS = [*ADDRESS_PAYLOAD, HASH, OPERATION, DAY]


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.change_log(spark, tables_dir).select(*_LOG_COLUMNS)


def _store(spark: SparkSession, tables_dir: str, name: str) -> ChangeStore:
    store = ChangeStore(spark, scratch(spark, name))
    store.adopt_log(_log(spark, tables_dir))
    return store


def counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of the log: events per operation as stored, and the number of distinct events."""
    op = F.col(OPERATION)
    copies = _log(spark, tables_dir).groupBy(*_LOG_COLUMNS).count()
    return copies.groupBy(DAY).agg(
        F.sum(F.when(op == INSERT, F.col("count")).otherwise(0)).cast("bigint").alias("inserts"),
        F.sum(F.when(op == UPDATE, F.col("count")).otherwise(0)).cast("bigint").alias("updates"),
        F.sum(F.when(op == DELETE, F.col("count")).otherwise(0)).cast("bigint").alias("deletes"),
        F.count("*").alias("distinct_events"),
    )


def events_up_to(spark: SparkSession, tables_dir: str, day=FILTER_DAY) -> DataFrame:
    """Every event with ``day <= D``, repeats kept, as stored."""
    return rp.events_until(_log(spark, tables_dir), day)


def latest_event_per_key(spark: SparkSession, tables_dir: str, day=LAST_LOG_DAY) -> DataFrame:
    """Per key, its most recent event on or before ``day``, as stored."""
    return rp.latest_events(_log(spark, tables_dir), ADDRESS_KEY, day)


def operation_breakdown(spark: SparkSession, tables_dir: str, day=LAST_LOG_DAY) -> DataFrame:
    """Events to replay up to ``day``, per operation."""
    return rp.operation_breakdown(_log(spark, tables_dir), day)


def breakdown_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each day of the log, cumulative events per operation."""
    return rp.breakdown_series(_log(spark, tables_dir))


def table_size_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of addresses present after replay to each day of the log."""
    return rp.snapshot_sizes(_log(spark, tables_dir).select(*ADDRESS_KEY, HASH, OPERATION, DAY), ADDRESS_KEY)


def validity_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each address version with the day it became valid and the day it stopped (NULL if current)."""
    return rp.validity_ranges(_log(spark, tables_dir), ADDRESS_KEY, ADDRESS_PAYLOAD)


def key_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: first and last change day, distinct changes per kind, and whether it exists at the end."""
    return rp.key_lifecycle(_log(spark, tables_dir), ADDRESS_KEY)


def returning_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys inserted again after a deletion, and whether they came back with the same values."""
    return rp.returning_keys(_log(spark, tables_dir), ADDRESS_KEY, ADDRESS_PAYLOAD)


def integrity_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated events, same-day conflicts and events inconsistent with the replayed state."""
    return rp.integrity_issues(_log(spark, tables_dir), ADDRESS_KEY)


def net_changes_between(spark: SparkSession, tables_dir: str, old_day=DIFF_FROM, new_day=DIFF_TO) -> DataFrame:
    """Net inserts, deletes and updates between the tables as of two past days, from the log alone."""
    events = _log(spark, tables_dir)
    old = rp.state_with_fingerprint(rp.events_until(events, old_day), ADDRESS_KEY, ADDRESS_PAYLOAD)
    new = rp.state_with_fingerprint(rp.events_until(events, new_day), ADDRESS_KEY, ADDRESS_PAYLOAD)
    return diff_keyed(old, new, ADDRESS_PAYLOAD)


def present_rows(spark: SparkSession, tables_dir: str, day=LAST_LOG_DAY) -> DataFrame:
    """Each key's latest event up to ``day`` with tombstones (DELETE) dropped, then the store columns.

    The DELETE filter runs after the per-key ranking: filtering first would
    resurrect the previous version of a deleted key.
    """
    latest = rp.latest_events(_log(spark, tables_dir), ADDRESS_KEY, day)
    return rp.drop_tombstones(latest, ADDRESS_PAYLOAD)


def table_as_of(spark: SparkSession, tables_dir: str, day=LAST_LOG_DAY) -> DataFrame:
    """Time travel: the table as of ``day`` rebuilt from the log, exported to a folder and read back.

    Before exporting, the number of events to replay and their breakdown per
    operation are logged.
    """
    events = rp.events_until(_log(spark, tables_dir), day)
    breakdown = {r[OPERATION]: r["count"] for r in rp.operation_breakdown(events).collect()}
    log.info("replaying %d events up to %s: %s", sum(breakdown.values()), day, breakdown)
    return export_as_of(spark, tables_dir, day)


def export_as_of(spark: SparkSession, tables_dir: str, day=EXPORT_DAY, target: str | None = None) -> DataFrame:
    """Export the table as of ``day``, payload only, and read it back.

    ``target`` (a new folder in the session's shared one by default) loses what it held. A
    folder among the store's own tables is refused before anything is read.
    """
    path = target or scratch(spark, "export")
    check_outside(spark, path, tables_dir)
    rp.as_of(_log(spark, tables_dir), day, ADDRESS_KEY, ADDRESS_PAYLOAD).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def compact_log(spark: SparkSession, tables_dir: str, cutoff=COMPACTION_CUTOFF) -> DataFrame:
    """Fold every event up to ``cutoff`` into one baseline; returns the compacted log."""
    return _store(spark, tables_dir, "compact").compact(cutoff)


def deduplicate_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove exact repeated events, rewriting only the days that have repeats; returns the cleaned log."""
    store = _store(spark, tables_dir, "dedupe")
    events = store.log()
    copies = events.groupBy(*_LOG_COLUMNS).count()
    affected = [r[0] for r in copies.where(F.col("count") > 1).select(DAY).distinct().collect()]
    if affected:
        cleaned = rp.distinct_events(events.where(F.col(DAY).isin(affected)))
        staging = scratch(spark, "dedupe-days")
        cleaned.write.partitionBy(DAY).parquet(staging)
        staged = spark.read.schema(events.schema).option("basePath", staging).parquet(staging)
        for d in affected:
            store.replace_day(staged.where(F.col(DAY) == F.lit(d)), d)
    log.info("rewrote %d day(s) with repeated events: %s", len(affected), affected)
    return store.log()


# Expected results as DuckDB SQL, for the default days.
_ALL = ", ".join(_LOG_COLUMNS)
COUNTS_BY_DAY_SQL = (
    "SELECT day, count(*) FILTER (WHERE operation = 'INSERT')::BIGINT AS inserts, "
    "count(*) FILTER (WHERE operation = 'UPDATE')::BIGINT AS updates, "
    "count(*) FILTER (WHERE operation = 'DELETE')::BIGINT AS deletes, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM change_log d WHERE d.day = c.day))::BIGINT AS distinct_events "
    "FROM change_log c GROUP BY day"
)
EVENTS_UP_TO_SQL = f"SELECT {_ALL} FROM change_log WHERE day <= DATE '2025-02-21'"
LATEST_EVENT_PER_KEY_SQL = (
    f"SELECT {_ALL} FROM change_log WHERE day <= DATE '2025-02-26' "
    f"QUALIFY row_number() OVER (PARTITION BY cle_interop ORDER BY day DESC, {q.SAME_DAY_ORDER}) = 1"
)
OPERATION_BREAKDOWN_SQL = "SELECT operation, count(*)::BIGINT AS count FROM change_log WHERE day <= DATE '2025-02-26' GROUP BY operation"
BREAKDOWN_SERIES_SQL = (
    "SELECT d.day, o.operation, count(*)::BIGINT AS count FROM (SELECT DISTINCT day FROM change_log) d "
    "JOIN change_log o ON o.day <= d.day GROUP BY d.day, o.operation"
)
TABLE_SIZE_BY_DAY_SQL = (
    "SELECT d.day, (SELECT count(*) FROM (SELECT operation FROM change_log c WHERE c.day <= d.day "
    f"QUALIFY row_number() OVER (PARTITION BY cle_interop ORDER BY day DESC, {q.SAME_DAY_ORDER}) = 1) "
    "WHERE operation <> 'DELETE')::BIGINT AS addresses FROM (SELECT DISTINCT day FROM change_log) d"
)
_DAILY = f"SELECT * FROM change_log QUALIFY row_number() OVER (PARTITION BY cle_interop, day ORDER BY {q.SAME_DAY_ORDER}) = 1"
VALIDITY_RANGES_SQL = (
    f"SELECT {q.PAYLOAD}, day AS valid_from, valid_to FROM (SELECT *, lead(day) OVER (PARTITION BY cle_interop ORDER BY day) AS valid_to "
    f"FROM ({_DAILY})) WHERE operation <> 'DELETE'"
)
KEY_LIFECYCLE_SQL = (
    "SELECT cle_interop, min(day) AS first_day, max(day) AS last_day, "
    "count(*) FILTER (WHERE operation = 'INSERT')::BIGINT AS inserts, count(*) FILTER (WHERE operation = 'UPDATE')::BIGINT AS updates, "
    "count(*) FILTER (WHERE operation = 'DELETE')::BIGINT AS deletes, "
    "bool_or(operation <> 'DELETE') FILTER (WHERE is_last) AS present_at_end "
    f"FROM (SELECT *, day = max(day) OVER (PARTITION BY cle_interop) AS is_last FROM (SELECT DISTINCT {_ALL} FROM change_log)) GROUP BY cle_interop"
)
RETURNING_KEYS_SQL = (
    f"WITH e AS (SELECT DISTINCT {_ALL} FROM change_log) "
    "SELECT i.cle_interop, d.day AS deleted_day, i.day AS returned_day, "
    "(" + " AND ".join(f"i.{c} IS NOT DISTINCT FROM d.{c}" for c in ADDRESS_PAYLOAD) + ") AS same_values "
    "FROM e i JOIN e d ON d.cle_interop IS NOT DISTINCT FROM i.cle_interop AND d.operation = 'DELETE' AND d.day < i.day "
    "WHERE i.operation = 'INSERT' "
    "QUALIFY row_number() OVER (PARTITION BY i.cle_interop, i.day, "
    + ", ".join(f"i.{c}" for c in ADDRESS_PAYLOAD)
    + ", i.hash_value ORDER BY d.day DESC, "
    + ", ".join(f"d.{c} DESC NULLS LAST" for c in ADDRESS_PAYLOAD)
    + ") = 1"
)
NET_CHANGES_BETWEEN_SQL = q.diff(
    f"SELECT {q.PAYLOAD}, {q.STRICT_FP} AS hash_value FROM ({q.replay("day <= DATE '2025-02-18'")})",
    f"SELECT {q.PAYLOAD}, {q.STRICT_FP} AS hash_value FROM ({q.replay("day <= DATE '2025-02-25'")})",
)
PRESENT_ROWS_SQL = f"SELECT {q.PAYLOAD} FROM ({q.replay("day <= DATE '2025-02-26'")})"
TABLE_AS_OF_SQL = f"SELECT {q.PAYLOAD} FROM ({q.replay("day <= DATE '2025-02-26'")})"
EXPORT_AS_OF_SQL = f"SELECT {q.PAYLOAD} FROM ({q.replay("day <= DATE '2025-02-24'")})"
COMPACT_LOG_SQL = (
    f"SELECT {q.PAYLOAD}, {q.STRICT_FP} AS hash_value, 'INSERT' AS operation, DATE '2025-02-22' AS day "
    f"FROM ({q.replay("day <= DATE '2025-02-22'")}) "
    f"UNION ALL SELECT {_ALL} FROM change_log WHERE day > DATE '2025-02-22'"
)
DEDUPLICATE_LOG_SQL = f"SELECT DISTINCT {_ALL} FROM change_log"
INTEGRITY_ISSUES_SQL = (
    f"WITH c AS (SELECT {_ALL}, count(*) AS n FROM change_log GROUP BY ALL), "
    f"dec AS (SELECT cle_interop, day, operation AS deciding FROM c "
    f"QUALIFY row_number() OVER (PARTITION BY cle_interop, day ORDER BY {q.SAME_DAY_ORDER}) = 1), "
    "pd AS (SELECT cle_interop, day, (sum(n) - count(*))::BIGINT AS extra, count(*)::BIGINT AS distinct_rows, "
    "count(*) FILTER (WHERE operation = 'DELETE')::BIGINT AS n_delete, count(*) FILTER (WHERE operation = 'INSERT')::BIGINT AS n_insert, "
    "count(*) FILTER (WHERE operation = 'UPDATE')::BIGINT AS n_update FROM c GROUP BY cle_interop, day), "
    "p AS (SELECT pd.*, coalesce(lag(dec.deciding) OVER (PARTITION BY pd.cle_interop ORDER BY pd.day) <> 'DELETE', false) AS present "
    "FROM pd JOIN dec ON pd.cle_interop IS NOT DISTINCT FROM dec.cle_interop AND pd.day = dec.day) "
    "SELECT cle_interop, day, 'repeated_event' AS kind, extra AS count FROM p WHERE extra > 0 "
    "UNION ALL SELECT cle_interop, day, 'conflicting_events', distinct_rows FROM p WHERE distinct_rows > 1 "
    "UNION ALL SELECT cle_interop, day, 'delete_of_absent', n_delete FROM p WHERE NOT present AND n_delete > 0 "
    "UNION ALL SELECT cle_interop, day, 'insert_of_present', n_insert FROM p WHERE present AND n_insert > 0 "
    "UNION ALL SELECT cle_interop, day, 'update_of_absent', n_update FROM p WHERE NOT present AND n_update > 0"
)
