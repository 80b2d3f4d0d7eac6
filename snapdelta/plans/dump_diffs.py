"""Jobs comparing the dumps of two days.

Each job reads ``address_dumps`` and ``dump_files`` from a tables folder, builds
the snapshot of an old and a new day (the newest file per shard, one row per key
with the smallest fingerprint) and compares them. The days default to a pair a
week apart in the delivered series and can be passed explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.functions.columns import ADDRESS_KEY, ADDRESS_PAYLOAD, HASH, KEY_STRUCT, OPERATION, POSTAL_KEY
from snapdelta.functions.normalize import NUMERIC_COLUMNS, same_normalized
from snapdelta.operators import diff as diffs
from snapdelta.operators.snapshots import snapshot_keyed, snapshot_keys
from snapdelta.plans import sql_text as q
from snapdelta.sources import tables


OLD_DAY = dt.date(2025, 3, 4)
NEW_DAY = dt.date(2025, 3, 12)

_KEY = ADDRESS_KEY[0]
_OUT = [*ADDRESS_PAYLOAD, HASH]


def _sides(spark: SparkSession, tables_dir: str):
    return tables.dumps(spark, tables_dir), tables.manifest(spark, tables_dir)


def inserted_addresses(spark: SparkSession, tables_dir: str, old_day=OLD_DAY, new_day=NEW_DAY) -> DataFrame:
    """Rows of the new day's snapshot whose key is absent from the old day (the old side reads only keys)."""
    dumps, files = _sides(spark, tables_dir)
    new = snapshot_keyed(dumps, files, new_day)
    return diffs.only_in(new, snapshot_keys(dumps, files, old_day)).select(*_OUT)


def deleted_addresses(spark: SparkSession, tables_dir: str, old_day=OLD_DAY, new_day=NEW_DAY) -> DataFrame:
    """Rows of the old day's snapshot whose key is absent from the new day, with their old values."""
    dumps, files = _sides(spark, tables_dir)
    old = snapshot_keyed(dumps, files, old_day)
    return diffs.only_in(old, snapshot_keys(dumps, files, new_day)).select(*_OUT)


def updated_addresses(spark: SparkSession, tables_dir: str, old_day=OLD_DAY, new_day=NEW_DAY) -> DataFrame:
    """New rows of keys present on both days whose fingerprints differ (any byte counts)."""
    dumps, files = _sides(spark, tables_dir)
    old = snapshot_keyed(dumps, files, old_day, keep=[]).select(KEY_STRUCT, F.col(HASH).alias("__old_hash"))
    new = snapshot_keyed(dumps, files, new_day)
    return new.join(old, KEY_STRUCT).where(F.col(HASH) != F.col("__old_hash")).select(*_OUT)


def change_counts(spark: SparkSession, tables_dir: str, old_day=OLD_DAY, new_day=NEW_DAY) -> DataFrame:
    """One row of insertions, deletions and updates between two days; only keys and fingerprints travel."""
    dumps, files = _sides(spark, tables_dir)
    return diffs.change_counts_keyed(snapshot_keyed(dumps, files, old_day, keep=[]), snapshot_keyed(dumps, files, new_day, keep=[]))


def address_changes(spark: SparkSession, tables_dir: str, old_day=OLD_DAY, new_day=NEW_DAY) -> DataFrame:
    """Every inserted, deleted and updated address from the old day to the new one.

    The insert, delete and update counts are observed on the returned rows
    (see :func:`snapdelta.operators.diff.observed_counts`), so reporting them
    costs no extra pass over the data.
    """
    dumps, files = _sides(spark, tables_dir)
    changes = diffs.diff_keyed(snapshot_keyed(dumps, files, old_day), snapshot_keyed(dumps, files, new_day), ADDRESS_PAYLOAD)
    observed, _ = diffs.observed_counts(changes)
    return observed


def separate_change_sets(spark: SparkSession, tables_dir: str, old_day=OLD_DAY, new_day=NEW_DAY, day=None) -> DataFrame:
    """The three change sets computed stand-alone (two anti joins and one inner join), tagged and unioned.

    Each set is tagged with its operation, and with ``day`` when given (log
    events). :func:`address_changes` computes the same rows with a single
    full outer join; this form serves callers who need one set at a time.
    """
    dumps, files = _sides(spark, tables_dir)
    old = snapshot_keyed(dumps, files, old_day)
    new = snapshot_keyed(dumps, files, new_day)
    parts = [
        diffs.tag_changes(diffs.inserts(old.select(KEY_STRUCT), new), "INSERT", day),
        diffs.tag_changes(diffs.updates(old, new), "UPDATE", day),
        diffs.tag_changes(diffs.deletes(old, new.select(KEY_STRUCT)), "DELETE", day),
    ]
    return diffs.union_changes(parts, [*_OUT, OPERATION, *(["day"] if day is not None else [])])


def tagged_changes(spark: SparkSession, tables_dir: str, old_day=OLD_DAY, new_day=NEW_DAY) -> DataFrame:
    """The change sets between two days tagged as log events of the new day."""
    return separate_change_sets(spark, tables_dir, old_day, new_day, day=tables.as_day(new_day))


def changed_columns(spark: SparkSession, tables_dir: str, old_day=OLD_DAY, new_day=NEW_DAY) -> DataFrame:
    """For each updated key, the sorted names of the payload columns that differ."""
    dumps, files = _sides(spark, tables_dir)
    j = diffs.joined(snapshot_keyed(dumps, files, old_day), snapshot_keyed(dumps, files, new_day)).where(F.col(OPERATION) == "UPDATE")
    return j.select(F.col(f"{diffs.NEW}.{_KEY}").alias(_KEY), diffs.changed_columns(ADDRESS_PAYLOAD).alias("changed_columns"))


def text_only_changes(spark: SparkSession, tables_dir: str, old_day=OLD_DAY, new_day=NEW_DAY) -> DataFrame:
    """Updates that vanish once spacing, Unicode form, number formatting and empty strings are normalised.

    Normalisation (with its Python NFC step) runs only on the updated keys.
    """
    dumps, files = _sides(spark, tables_dir)
    j = diffs.joined(snapshot_keyed(dumps, files, old_day), snapshot_keyed(dumps, files, new_day)).where(F.col(OPERATION) == "UPDATE")
    same = [
        same_normalized(F.col(f"{diffs.OLD}.{c}"), F.col(f"{diffs.NEW}.{c}"), c in NUMERIC_COLUMNS) for c in ADDRESS_PAYLOAD
    ]
    all_same = same[0]
    for s in same[1:]:
        all_same = all_same & s
    return j.where(all_same).select(F.col(f"{diffs.NEW}.{_KEY}").alias(_KEY), diffs.changed_columns(ADDRESS_PAYLOAD).alias("changed_columns"))


def postal_address_changes(spark: SparkSession, tables_dir: str, old_day=OLD_DAY, new_day=NEW_DAY) -> DataFrame:
    """Diff keyed by the postal address (commune, street, number, suffix) instead of the interoperability key."""
    dumps, files = _sides(spark, tables_dir)
    old = snapshot_keyed(dumps, files, old_day, keys=POSTAL_KEY)
    new = snapshot_keyed(dumps, files, new_day, keys=POSTAL_KEY)
    return diffs.diff_keyed(old, new, ADDRESS_PAYLOAD)


_OLD = q.snapshot("dump_day = DATE '2025-03-04'")
_NEW = q.snapshot("dump_day = DATE '2025-03-12'")
_OLD_ROWS = f"SELECT {q.PAYLOAD}, hash_value FROM ({_OLD})"
_NEW_ROWS = f"SELECT {q.PAYLOAD}, hash_value FROM ({_NEW})"

# Expected results as DuckDB SQL, for the default days.
ADDRESS_CHANGES_SQL = q.diff(_OLD_ROWS, _NEW_ROWS)
INSERTED_ADDRESSES_SQL = f"SELECT {q.PAYLOAD}, hash_value FROM ({ADDRESS_CHANGES_SQL}) WHERE operation = 'INSERT'"
DELETED_ADDRESSES_SQL = f"SELECT {q.PAYLOAD}, hash_value FROM ({ADDRESS_CHANGES_SQL}) WHERE operation = 'DELETE'"
UPDATED_ADDRESSES_SQL = f"SELECT {q.PAYLOAD}, hash_value FROM ({ADDRESS_CHANGES_SQL}) WHERE operation = 'UPDATE'"
CHANGE_COUNTS_SQL = (
    "SELECT count(*) FILTER (WHERE operation = 'INSERT')::BIGINT AS insertions, "
    "count(*) FILTER (WHERE operation = 'DELETE')::BIGINT AS deletions, "
    f"count(*) FILTER (WHERE operation = 'UPDATE')::BIGINT AS updates FROM ({ADDRESS_CHANGES_SQL})"
)
TAGGED_CHANGES_SQL = f"SELECT *, DATE '2025-03-12' AS day FROM ({ADDRESS_CHANGES_SQL})"
CHANGED_COLUMNS_SQL = (
    "SELECT n.cle_interop, list_filter(["
    + ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in sorted(ADDRESS_PAYLOAD))
    + f"], lambda x: x IS NOT NULL) AS changed_columns FROM ({_OLD_ROWS}) o JOIN ({_NEW_ROWS}) n "
    "ON o.cle_interop IS NOT DISTINCT FROM n.cle_interop WHERE o.hash_value <> n.hash_value"
)


def _norm(side: str, c: str) -> str:
    return f"nullif(nfc_normalize(trim({side}.{c}, ' ')), '')"


def _same(c: str) -> str:
    a, b = _norm("o", c), _norm("n", c)
    if c in NUMERIC_COLUMNS:
        da, db = f"TRY_CAST({a} AS DECIMAL(38,12))", f"TRY_CAST({b} AS DECIMAL(38,12))"
        return f"(CASE WHEN {da} IS NOT NULL AND {db} IS NOT NULL THEN {da} = {db} ELSE {a} IS NOT DISTINCT FROM {b} END)"
    return f"({a} IS NOT DISTINCT FROM {b})"


TEXT_ONLY_CHANGES_SQL = (
    "SELECT n.cle_interop, list_filter(["
    + ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in sorted(ADDRESS_PAYLOAD))
    + f"], lambda x: x IS NOT NULL) AS changed_columns FROM ({_OLD_ROWS}) o JOIN ({_NEW_ROWS}) n "
    "ON o.cle_interop IS NOT DISTINCT FROM n.cle_interop WHERE o.hash_value <> n.hash_value AND "
    + " AND ".join(_same(c) for c in ADDRESS_PAYLOAD)
)


def _postal_snapshot(day: str) -> str:
    return (
        f"SELECT {q.PAYLOAD}, {q.STRICT_FP} AS hash_value FROM address_dumps a JOIN ({q.newest_files(day)}) f USING (file_id) "
        f"QUALIFY row_number() OVER (PARTITION BY commune_insee, voie_nom, numero, suffixe ORDER BY hash_value, {q.PAYLOAD_ORDER}) = 1"
    )


_PK = ("commune_insee", "voie_nom", "numero", "suffixe")
POSTAL_ADDRESS_CHANGES_SQL = (
    f"WITH o AS (SELECT *, true AS present FROM ({_postal_snapshot("dump_day = DATE '2025-03-04'")})), "
    f"n AS (SELECT *, true AS present FROM ({_postal_snapshot("dump_day = DATE '2025-03-12'")})) SELECT "
    + ", ".join(f"CASE WHEN n.present IS NULL THEN o.{c} ELSE n.{c} END AS {c}" for c in [*ADDRESS_PAYLOAD, "hash_value"])
    + ", CASE WHEN o.present IS NULL THEN 'INSERT' WHEN n.present IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS operation "
    "FROM o FULL OUTER JOIN n ON "
    + " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in _PK)
    + " WHERE o.present IS NULL OR n.present IS NULL OR o.hash_value <> n.hash_value"
)
