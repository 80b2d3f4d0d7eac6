"""Integration jobs: turning delivered dumps into change-log events.

Each job works on a store created in the session's shared folder (see
:mod:`snapdelta.sources.workspace`), seeded where needed with the existing
change log of the tables folder, and returns what it wrote, read back from the
store.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdelta.functions.columns import ADDRESS_KEY, ADDRESS_PAYLOAD, DAY, DUMP_DAY, FILE_ID, HASH, KEY_STRUCT, RECEIVED_AT, SHARD
from snapdelta.functions.fingerprint import CONCAT, STRICT, with_fingerprint
from snapdelta.operators.replay import replay_keyed
from snapdelta.operators.snapshots import snapshot, snapshot_keyed
from snapdelta.plans.store import ChangeStore
from snapdelta.sources import tables
from snapdelta.sources.deliveries import day_file_ids, day_rows, delivery_status, unknown_files
from snapdelta.sources.workspace import scratch
from snapdelta.plans import sql_text as q

log = logging.getLogger(__name__)

# The first delivered day after the stored log, and the day with a redelivery.
FIRST_DUMP_DAY = dt.date(2025, 3, 3)
REDELIVERED_DAY = dt.date(2025, 3, 11)


def _store_with_log(spark: SparkSession, tables_dir: str, name: str, encoding: str = STRICT) -> ChangeStore:
    store = ChangeStore(spark, scratch(spark, name), encoding=encoding)
    store.adopt_log(tables.change_log(spark, tables_dir))
    return store


def delivered_rows(spark: SparkSession, tables_dir: str, day) -> DataFrame:
    """Rows of a day's newest file per shard; a day without any delivered file is an error.

    A header-only file is a valid empty table, but a missing delivery is not:
    integrating it would log every key as deleted.
    """
    files = tables.manifest(spark, tables_dir)
    if not day_file_ids(files, day):
        raise ValueError(f"no file was delivered for {day}")
    return day_rows(tables.dumps(spark, tables_dir), files, day)


def integrate_day(spark: SparkSession, tables_dir: str, day=FIRST_DUMP_DAY, encoding: str = STRICT) -> DataFrame:
    """Integrate one day's dump into a store holding the existing log; returns that day's events."""
    rows = delivered_rows(spark, tables_dir, day)
    store = _store_with_log(spark, tables_dir, "integrate", encoding)
    result = store.integrate(rows, day)
    log.info("integrated %s: %d inserts, %d deletes, %d updates", result.day, result.insertions, result.deletions, result.updates)
    return store.events(day)


def integrate_day_legacy_digest(spark: SparkSession, tables_dir: str, day=FIRST_DUMP_DAY) -> DataFrame:
    """Like :func:`integrate_day`, with the legacy ``'||'``-joined digest, for byte-identical events."""
    return integrate_day(spark, tables_dir, day, encoding=CONCAT)


def first_load(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """First run on an empty store: every row of the earliest day's snapshot becomes an INSERT."""
    files = tables.manifest(spark, tables_dir)
    if day is None:
        day = files.agg(F.min(DUMP_DAY)).first()[0]
    store = ChangeStore(spark, scratch(spark, "baseline"))
    result = store.integrate(delivered_rows(spark, tables_dir, day), day)
    log.info("baseline %s: %d inserts", result.day, result.insertions)
    return store.events(day)


def _files_of_day(files: DataFrame, day, newest: bool) -> DataFrame:
    order = F.desc(RECEIVED_AT) if newest else F.asc(RECEIVED_AT)
    w = Window.partitionBy(SHARD).orderBy(order, F.desc(FILE_ID) if newest else F.asc(FILE_ID))
    day_files = files.where(F.col(DUMP_DAY) == F.lit(tables.as_day(day)))
    return day_files.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(FILE_ID)


def rerun_redelivered_day(spark: SparkSession, tables_dir: str, day=REDELIVERED_DAY) -> DataFrame:
    """Integrate a day from its first deliveries, then again from the corrected ones; the second run replaces the first."""
    store = _store_with_log(spark, tables_dir, "rerun")
    dumps, files = tables.dumps(spark, tables_dir), tables.manifest(spark, tables_dir)
    store.integrate(dumps.join(_files_of_day(files, day, newest=False), FILE_ID, "left_semi"), day)
    store.integrate(dumps.join(_files_of_day(files, day, newest=True), FILE_ID, "left_semi"), day)
    return store.events(day)


def integrate_all_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up on every delivered file in arrival order; returns the events of the days written."""
    store = _store_with_log(spark, tables_dir, "catch-up")
    days = store.integrate_deliveries(tables.dumps(spark, tables_dir), tables.manifest(spark, tables_dir))
    if not days:
        return store.log().limit(0)
    return store.log().where(F.col(DAY) >= F.lit(days[0]))


def backfill_late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integrate every delivered file into an empty store in arrival order; days that come late are put into their place.

    Returns the whole log. It is the one that arrival in the order of the days would have given.
    """
    store = ChangeStore(spark, scratch(spark, "backfill"))
    store.integrate_deliveries(tables.dumps(spark, tables_dir), tables.manifest(spark, tables_dir), backfill_late=True)
    return store.log()


def delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered file with its status (integrated, superseded, rejected as late) and its row count."""
    dumps, files = tables.dumps(spark, tables_dir), tables.manifest(spark, tables_dir)
    orphans = unknown_files(dumps, files).limit(5).collect()
    if orphans:
        raise ValueError(f"address_dumps has rows of files missing from the manifest: {[r[0] for r in orphans]}")
    rows = dumps.groupBy(FILE_ID).agg(F.count("*").alias("rows"))
    status = delivery_status(files).join(rows, FILE_ID, "left")
    return status.select(FILE_ID, SHARD, DUMP_DAY, RECEIVED_AT, "status", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def merge_day_into_latest(spark: SparkSession, tables_dir: str, day=FIRST_DUMP_DAY) -> DataFrame:
    """Rebuild the latest table from the log, then upsert one day's events into it."""
    rows = delivered_rows(spark, tables_dir, day)
    store = _store_with_log(spark, tables_dir, "merge")
    store.rebuild_latest()
    events = store.changes_for(rows, day)
    store.replace_day(events, day)
    return store.merge_into_latest(store.events(day))


def rebuild_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover the latest table from the change log alone, fingerprints recomputed."""
    return _store_with_log(spark, tables_dir, "rebuild").rebuild_latest()


def replace_latest(spark: SparkSession, tables_dir: str, first_day=dt.date(2025, 3, 4), second_day=dt.date(2025, 3, 5)) -> DataFrame:
    """Write one day's snapshot as the latest table, then overwrite it with the next day's; returns it read back."""
    dumps, files = tables.dumps(spark, tables_dir), tables.manifest(spark, tables_dir)
    store = ChangeStore(spark, scratch(spark, "latest"))
    snapshot(dumps, files, first_day).write.mode("overwrite").parquet(store.latest_path)
    snapshot(dumps, files, second_day).write.mode("overwrite").parquet(store.latest_path)
    return store.latest()


def stale_digest_effect(spark: SparkSession, tables_dir: str, day=FIRST_DUMP_DAY) -> DataFrame:
    """How many updates trusting stored digests reports, against recomputing them.

    Old is the log's final state with its stored ``hash_value``; new is the
    day's snapshot with strict fingerprints. Over keys on both sides, stored
    digests of another encoding make nearly every key look updated.
    """
    dumps, files = tables.dumps(spark, tables_dir), tables.manifest(spark, tables_dir)
    state = replay_keyed(tables.change_log(spark, tables_dir), ADDRESS_KEY)
    old = with_fingerprint(state.select(KEY_STRUCT, F.col(HASH).alias("stored"), *ADDRESS_PAYLOAD), ADDRESS_PAYLOAD, STRICT)
    new = snapshot_keyed(dumps, files, day).select(KEY_STRUCT, F.col(HASH).alias("fresh"))
    both = old.join(new, KEY_STRUCT)
    return both.agg(
        F.count_if(F.col("stored") != F.col("fresh")).alias("updates_trusting_stored"),
        F.count_if(F.col(HASH) != F.col("fresh")).alias("updates_rehashed"),
    )


# Expected results as DuckDB SQL, for the default days.
def _integration_sql(day: str, fp: str) -> str:
    old = f"SELECT {q.PAYLOAD}, {fp} AS hash_value FROM ({q.replay(f"day < DATE '{day}'")})"
    new = f"SELECT {q.PAYLOAD}, hash_value FROM ({q.snapshot(f"dump_day = DATE '{day}'", fp)})"
    return f"SELECT *, DATE '{day}' AS day FROM ({q.diff(old, new)})"


INTEGRATE_DAY_SQL = _integration_sql("2025-03-03", q.STRICT_FP)
INTEGRATE_DAY_LEGACY_DIGEST_SQL = _integration_sql("2025-03-03", q.CONCAT_FP)
RERUN_REDELIVERED_DAY_SQL = _integration_sql("2025-03-11", q.STRICT_FP)
FIRST_LOAD_SQL = (
    f"SELECT {q.PAYLOAD}, hash_value, 'INSERT' AS operation, dump_day AS day "
    f"FROM ({q.snapshot('dump_day = (SELECT min(dump_day) FROM dump_files)')})"
)
MERGE_DAY_INTO_LATEST_SQL = f"SELECT {q.PAYLOAD}, hash_value FROM ({q.snapshot("dump_day = DATE '2025-03-03'")})"
REPLACE_LATEST_SQL = f"SELECT {q.PAYLOAD}, hash_value FROM ({q.snapshot("dump_day = DATE '2025-03-05'")})"
REBUILD_LATEST_SQL = f"SELECT {q.PAYLOAD}, {q.STRICT_FP} AS hash_value FROM ({q.replay()})"
DELIVERY_REPORT_SQL = (
    "WITH f AS (SELECT *, coalesce((SELECT max(e.dump_day) FROM dump_files e WHERE e.received_at < d.received_at) > d.dump_day, false) AS late "
    "FROM dump_files d), r AS (SELECT file_id, count(*)::BIGINT AS rows FROM address_dumps GROUP BY file_id) "
    "SELECT f.file_id, f.shard, f.dump_day, f.received_at, CASE WHEN late THEN 'rejected_late' "
    "WHEN row_number() OVER (PARTITION BY shard, dump_day, late ORDER BY received_at DESC, f.file_id DESC) = 1 THEN 'integrated' "
    "ELSE 'superseded' END AS status, coalesce(r.rows, 0)::BIGINT AS rows FROM f LEFT JOIN r USING (file_id)"
)
STALE_DIGEST_EFFECT_SQL = (
    f"WITH o AS (SELECT cle_interop, hash_value AS stored, {q.STRICT_FP} AS fresh_old FROM ({q.replay()})), "
    f"n AS (SELECT cle_interop, hash_value AS fresh FROM ({q.snapshot("dump_day = DATE '2025-03-03'")})) "
    "SELECT count(*) FILTER (WHERE stored <> fresh)::BIGINT AS updates_trusting_stored, "
    "count(*) FILTER (WHERE fresh_old <> fresh)::BIGINT AS updates_rehashed "
    "FROM o JOIN n ON o.cle_interop IS NOT DISTINCT FROM n.cle_interop"
)
BACKFILL_LATE_DELIVERIES_SQL = q.day_log("SELECT DISTINCT dump_day AS day FROM dump_files", q.ALL_SNAPSHOTS)
_ROW = ", ".join(f"CASE WHEN n.dump_day IS NULL THEN o.{c} ELSE n.{c} END AS {c}" for c in [*ADDRESS_PAYLOAD, "hash_value"])
INTEGRATE_ALL_DELIVERIES_SQL = (
    "WITH late AS (SELECT d.*, coalesce((SELECT max(e.dump_day) FROM dump_files e WHERE e.received_at < d.received_at) > d.dump_day, "
    "false) AS late FROM dump_files d), "
    "acc AS (SELECT file_id, shard, dump_day FROM late WHERE NOT late "
    "QUALIFY row_number() OVER (PARTITION BY shard, dump_day ORDER BY received_at DESC, file_id DESC) = 1), "
    f"s AS (SELECT * FROM (SELECT f.dump_day, {q.PAYLOAD}, {q.STRICT_FP} AS hash_value FROM address_dumps a JOIN acc f USING (file_id)) "
    f"QUALIFY row_number() OVER (PARTITION BY dump_day, cle_interop ORDER BY hash_value, {q.PAYLOAD_ORDER}) = 1), "
    f"init AS (SELECT (SELECT max(day) FROM change_log) AS dump_day, {q.PAYLOAD}, {q.STRICT_FP} AS hash_value FROM ({q.replay()})), "
    "st AS (SELECT * FROM s WHERE dump_day > (SELECT max(day) FROM change_log) UNION ALL SELECT * FROM init), "
    "c AS (SELECT dump_day, lag(dump_day) OVER (ORDER BY dump_day) AS previous_day FROM (SELECT DISTINCT dump_day FROM st)), "
    "old AS (SELECT c.dump_day AS day, st.* EXCLUDE (dump_day) FROM st JOIN c ON st.dump_day = c.previous_day), "
    "new AS (SELECT st.* FROM st JOIN c ON st.dump_day = c.dump_day WHERE c.previous_day IS NOT NULL), "
    "ch AS (SELECT coalesce(o.day, n.dump_day) AS day, "
    "CASE WHEN o.day IS NULL THEN 'INSERT' WHEN n.dump_day IS NULL THEN 'DELETE' "
    "WHEN o.hash_value <> n.hash_value THEN 'UPDATE' END AS operation, "
    f"{_ROW} FROM old o FULL OUTER JOIN new n ON o.day = n.dump_day AND o.cle_interop IS NOT DISTINCT FROM n.cle_interop) "
    f"SELECT {q.PAYLOAD}, hash_value, operation, day FROM ch WHERE operation IS NOT NULL"
)
