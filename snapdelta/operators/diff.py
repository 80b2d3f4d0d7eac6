"""Comparing two snapshots of a keyed table.

The three change sets (inserts, deletes, updates) come from one full outer join
on the key struct, classified with ``when``: a key only in the new side is an
INSERT carrying the new row, a key only in the old side a DELETE carrying the old
row, and a key on both sides with different fingerprints an UPDATE carrying the
new row. Both sides arrive deduplicated and hash-partitioned on the key struct,
so the join adds no shuffle of its own.

The diff is the net change between the two snapshots: a key deleted and
restored unchanged in between does not appear.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from snapdelta.functions.columns import DELETE, HASH, INSERT, KEY_STRUCT, OPERATION, UPDATE, qcol, qcols
from snapdelta.functions.fingerprint import STRICT, ensure_fingerprint
from snapdelta.operators.dedup import deduplicate_keyed, with_key

OLD, NEW = "__old", "__new"


def _o(c: str) -> Column:
    return qcol(c, OLD)


def _n(c: str) -> Column:
    return qcol(c, NEW)


def _classify() -> Column:
    return (
        F.when(_o(KEY_STRUCT).isNull(), F.lit(INSERT))
        .when(_n(KEY_STRUCT).isNull(), F.lit(DELETE))
        .when(_o(HASH) != _n(HASH), F.lit(UPDATE))
    )


def joined(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join of two keyed snapshots, with the net ``operation`` of each key (NULL if unchanged)."""
    j = old.alias(OLD).join(new.alias(NEW), _o(KEY_STRUCT) == _n(KEY_STRUCT), "full_outer")
    return j.withColumn(OPERATION, _classify())


def diff_keyed(old: DataFrame, new: DataFrame, payload: Sequence[str]) -> DataFrame:
    """Changes from ``old`` to ``new``; both carry the key struct, payload and ``hash_value``.

    Output: payload, ``hash_value`` and ``operation``; deletes carry the old values.
    """
    j = joined(old, new).where(F.col(OPERATION).isNotNull())
    is_delete = F.col(OPERATION) == DELETE
    cols = [F.when(is_delete, _o(c)).otherwise(_n(c)).alias(c) for c in [*payload, HASH]]
    return j.select(*cols, F.col(OPERATION))


def change_counts_keyed(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row ``(insertions, deletions, updates)`` from two keyed snapshots; only keys and hashes are read."""
    j = joined(old.select(KEY_STRUCT, HASH), new.select(KEY_STRUCT, HASH))
    return counts_of(j)


def counts_of(changes: DataFrame) -> DataFrame:
    """Insert, delete and update counts of a change set; always one row, zeros included."""
    op = F.col(OPERATION)
    return changes.agg(
        F.count_if(op == INSERT).alias("insertions"),
        F.count_if(op == DELETE).alias("deletions"),
        F.count_if(op == UPDATE).alias("updates"),
    )


def observed_counts(changes: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach insert, delete and update counts to a change set without an extra pass.

    The returned :class:`Observation` holds ``insertions``, ``deletions`` and
    ``updates`` once the returned DataFrame has been computed by an action (a
    write, say); zeros are included.
    """
    obs = Observation()
    op = F.col(OPERATION)
    observed = changes.observe(
        obs,
        F.count_if(op == INSERT).alias("insertions"),
        F.count_if(op == DELETE).alias("deletions"),
        F.count_if(op == UPDATE).alias("updates"),
    )
    return observed, obs


def changed_columns(payload: Sequence[str]) -> Column:
    """Sorted names of the payload columns whose values differ between the joined sides (NULL equals NULL)."""
    flags = [F.when(~_o(c).eqNullSafe(_n(c)), F.lit(c)) for c in sorted(payload)]
    return F.array_compact(F.array(*flags))


def diff(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    encoding: str = STRICT,
    rehash: bool = False,
) -> DataFrame:
    """Changes between two snapshot tables keyed on ``keys``.

    Each side is deduplicated (smallest fingerprint per key). A side that
    already has ``hash_value`` keeps it unless ``rehash`` is set; the two sides
    must then use the same encoding, or every row looks updated.
    """
    o = deduplicate_keyed(ensure_fingerprint(old.select(*qcols(payload), *([HASH] if HASH in old.columns else [])), payload, encoding, rehash), keys)
    n = deduplicate_keyed(ensure_fingerprint(new.select(*qcols(payload), *([HASH] if HASH in new.columns else [])), payload, encoding, rehash), keys)
    return diff_keyed(o, n, payload)


def tag_changes(changes: DataFrame, operation: str, day=None) -> DataFrame:
    """Add a constant ``operation`` and, for log events, a constant ``day``."""
    tagged = changes.withColumn(OPERATION, F.lit(operation))
    return tagged if day is None else tagged.withColumn("day", F.lit(day))


def inserts(old_keys: DataFrame, new: DataFrame) -> DataFrame:
    """New rows whose key is absent from the old side (left anti join on the key struct)."""
    return only_in(new, old_keys)


def deletes(old: DataFrame, new_keys: DataFrame) -> DataFrame:
    """Old rows whose key is absent from the new side, with their old values."""
    return only_in(old, new_keys)


def updates(old: DataFrame, new: DataFrame) -> DataFrame:
    """New rows of keys on both sides whose fingerprints differ (inner join on key and old fingerprint)."""
    previous = old.select(KEY_STRUCT, F.col(HASH).alias("__previous_hash"))
    return new.join(previous, KEY_STRUCT).where(F.col(HASH) != F.col("__previous_hash")).drop("__previous_hash")


def union_changes(parts: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """``UNION ALL`` of change sets aligned by column name."""
    out = parts[0].select(*qcols(columns))
    for p in parts[1:]:
        out = out.unionByName(p.select(*qcols(columns)))
    return out


def keys_of(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct key structs of a table; reads only the key columns."""
    return with_key(df.select(*qcols(keys)), keys).select(KEY_STRUCT).distinct()


def only_in(left_keyed: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Rows of a keyed table whose key is absent from ``right_keys`` (a left anti join)."""
    return left_keyed.join(right_keys, KEY_STRUCT, "left_anti")
