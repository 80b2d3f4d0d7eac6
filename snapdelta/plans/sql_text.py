"""Pieces of DuckDB SQL stating the expected result of each job.

Each job module keeps, beside its code, SQL that restates independently of the
Spark plan what the job returns; the test-suite runs it in DuckDB over the same
Parquet tables (registered as views) and compares.
"""

from __future__ import annotations

from snapdelta.functions.columns import ADDRESS_PAYLOAD

PAYLOAD = ", ".join(ADDRESS_PAYLOAD)

# Tie-break after the fingerprint: the payload itself, in delivery order, NULL first.
PAYLOAD_ORDER = ", ".join(f"{c} NULLS FIRST" for c in ADDRESS_PAYLOAD)

# Strict fingerprint: '<length>:<value>' or 'N' per column, in ascending name order.
STRICT_FP = (
    "sha256("
    + " || ".join(f"CASE WHEN {c} IS NULL THEN 'N' ELSE length({c})::VARCHAR || ':' || {c} END" for c in sorted(ADDRESS_PAYLOAD))
    + ")"
)

# Legacy fingerprint: non-NULL values joined by '||' in ascending name order.
CONCAT_FP = "sha256(concat_ws('||', " + ", ".join(sorted(ADDRESS_PAYLOAD)) + "))"


def newest_files(where: str) -> str:
    """Newest file per shard and day among manifest rows matching ``where``."""
    return (
        "SELECT file_id, shard, dump_day FROM dump_files WHERE " + where + " "
        "QUALIFY row_number() OVER (PARTITION BY shard, dump_day ORDER BY received_at DESC, file_id DESC) = 1"
    )


def snapshot(day_condition: str, fp: str = STRICT_FP) -> str:
    """Snapshot of the day(s) matching ``day_condition``: one row per key and day, smallest fingerprint."""
    return (
        f"SELECT * FROM (SELECT f.dump_day, {PAYLOAD}, {fp} AS hash_value FROM address_dumps a "
        f"JOIN ({newest_files(day_condition)}) f USING (file_id)) "
        f"QUALIFY row_number() OVER (PARTITION BY dump_day, cle_interop ORDER BY hash_value, {PAYLOAD_ORDER}) = 1"
    )


LAST_DAY = "dump_day = (SELECT max(dump_day) FROM dump_files)"

# Same-day tie-break of change-log events: stored digest, operation, then payload.
SAME_DAY_ORDER = "hash_value, operation, " + ", ".join(f"{c} NULLS FIRST" for c in sorted(ADDRESS_PAYLOAD))


def replay(day_condition: str = "TRUE") -> str:
    """Change-log state after the events matching ``day_condition`` (payload and stored hash)."""
    return (
        f"SELECT {PAYLOAD}, hash_value FROM (SELECT * FROM change_log WHERE {day_condition} "
        f"QUALIFY row_number() OVER (PARTITION BY cle_interop ORDER BY day DESC, {SAME_DAY_ORDER}) = 1) "
        "WHERE operation <> 'DELETE'"
    )


def diff(old: str, new: str) -> str:
    """Net changes from relation ``old`` to ``new`` (both with payload and hash_value), keyed on cle_interop."""
    picks = ", ".join(f"CASE WHEN n.cle_interop_k IS NULL THEN o.{c} ELSE n.{c} END AS {c}" for c in [*ADDRESS_PAYLOAD, "hash_value"])
    return (
        f"SELECT {picks}, CASE WHEN o.cle_interop_k IS NULL THEN 'INSERT' WHEN n.cle_interop_k IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS operation "
        f"FROM (SELECT *, true AS cle_interop_k FROM ({old})) o FULL OUTER JOIN (SELECT *, true AS cle_interop_k FROM ({new})) n "
        "ON o.cle_interop IS NOT DISTINCT FROM n.cle_interop "
        "WHERE o.cle_interop_k IS NULL OR n.cle_interop_k IS NULL OR o.hash_value <> n.hash_value"
    )


# The latest-received file per shard of every dump day, as one table per day.
ALL_SNAPSHOTS = f"SELECT dump_day AS day, {PAYLOAD}, hash_value FROM ({snapshot('TRUE')})"


def day_log(days: str, states: str, columns: str = PAYLOAD + ", hash_value") -> str:
    """Log of the changes between successive ``days`` (column day) of ``states`` (day, then ``columns``, one row per key).

    Every row of the first day is an INSERT. Rows differ if any of ``columns`` does.
    """
    row = ", ".join(f"CASE WHEN n.day IS NULL THEN o.{c} ELSE n.{c} END AS {c}" for c in columns.split(", "))
    same = " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in columns.split(", "))
    return (
        f"WITH st AS ({states}), cal AS (SELECT day, lag(day) OVER (ORDER BY day) AS previous FROM ({days})), "
        "old AS (SELECT cal.day AS at_day, st.* FROM st JOIN cal ON st.day = cal.previous), "
        "new AS (SELECT st.* FROM st JOIN cal USING (day)) "
        f"SELECT {row}, CASE WHEN o.at_day IS NULL THEN 'INSERT' WHEN n.day IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS operation, "
        "coalesce(n.day, o.at_day) AS day FROM old o FULL OUTER JOIN new n ON o.at_day = n.day AND o.cle_interop IS NOT DISTINCT FROM n.cle_interop "
        f"WHERE o.at_day IS NULL OR n.day IS NULL OR NOT ({same})"
    )
