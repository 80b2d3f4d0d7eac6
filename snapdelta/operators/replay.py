"""Rebuilding and auditing state from the change log.

Every INSERT and UPDATE event carries the whole new row and every DELETE the
whole old row, so the state of a key on day D is simply its last event with
``day <= D``, unless that event is a DELETE. No event-by-event application is
needed: replay is a filter and a top-1 per key (a ``min`` over a struct led by
the negated day), which Spark aggregates partially before the shuffle, with the
day filter pushed into the scan as a partition filter.

When a key has several differing events on its deciding day (a known defect of
some stored logs), the event with the smallest stored ``hash_value``, then the
smallest ``operation``, decides. Exact repeated events never matter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdelta.functions.columns import DAY, DELETE, HASH, INSERT, KEY_STRUCT, OPERATION, UPDATE, payload_of, qcol, qcols
from snapdelta.functions.fingerprint import STRICT, with_fingerprint
from snapdelta.operators.dedup import smallest_per_group, with_key
from snapdelta.sources.tables import day_literal

OPERATIONS = (DELETE, INSERT, UPDATE)

# Order of same-day events of one key: the first decides. Stored digests can
# collide for different payloads, so the payload columns (ascending names,
# NULL first) break the remaining ties.
SAME_DAY_ORDER: tuple[str, ...] = (HASH, OPERATION)


def same_day_order(log: DataFrame) -> list[Column]:
    payload = sorted(payload_of(log.columns))
    return [F.col(c) for c in SAME_DAY_ORDER] + qcols(payload)


def _latest_day_first() -> Column:
    """Negated day number: ascending order puts the latest day first."""
    return -F.datediff(F.col(DAY), F.lit(dt.date(1970, 1, 1)))


def events_until(log: DataFrame, day: str | dt.date) -> DataFrame:
    """Events with ``day <= D``; the bound is inclusive."""
    return log.where(F.col(DAY) <= day_literal(day))


def events_before(log: DataFrame, day: str | dt.date) -> DataFrame:
    """Events with ``day < D``: the state a run of day D starts from."""
    return log.where(F.col(DAY) < day_literal(day))


def latest_events_keyed(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, its event on its latest day (with the key struct).

    The row's own columns, put in the order that decides between events of one day,
    break the ties, so that every column is shuffled once.
    """
    decisive = log.select(*same_day_order(log), DAY)
    latest = smallest_per_group(with_key(decisive, keys), [KEY_STRUCT], [_latest_day_first()])
    return latest.select(KEY_STRUCT, *qcols(log.columns))


def latest_events(log: DataFrame, keys: Sequence[str], until: str | dt.date | None = None) -> DataFrame:
    """Per key, its most recent event up to ``until`` (inclusive), all columns as stored."""
    src = events_until(log, until) if until is not None else log
    return latest_events_keyed(src, keys).drop(KEY_STRUCT)


def replay_keyed(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """State after every event of ``log``: present keys with their last payload, stored hash and key struct."""
    return latest_events_keyed(log, keys).where(F.col(OPERATION) != DELETE)


def drop_tombstones(latest: DataFrame, payload: Sequence[str]) -> DataFrame:
    """From one deciding event per key: drop DELETE events, then ``operation``, ``day`` and ``hash_value``."""
    return latest.where(F.col(OPERATION) != DELETE).select(*qcols(payload))


def as_of(log: DataFrame, day: str | dt.date, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """The table as it stood on ``day`` (inclusive): one row per present key, payload only."""
    return replay_keyed(events_until(log, day), keys).select(*qcols(payload))


def state_with_fingerprint(
    log: DataFrame, keys: Sequence[str], payload: Sequence[str], encoding: str = STRICT, added: Sequence[str] = ()
) -> DataFrame:
    """Replayed state with ``hash_value`` recomputed from the payload (stored digests are not trusted)."""
    state = replay_keyed(log, keys).select(KEY_STRUCT, *qcols([*payload, *added]))
    return with_fingerprint(state, payload, encoding, added)


def operation_breakdown(log: DataFrame, day: str | dt.date | None = None) -> DataFrame:
    """Events per operation up to ``day``; repeated rows each count. Absent operations have no row."""
    src = events_until(log, day) if day is not None else log
    return src.groupBy(OPERATION).count().orderBy(OPERATION)


def _per_day_operation_counts(log: DataFrame) -> DataFrame:
    op = F.col(OPERATION)
    return log.groupBy(DAY).agg(*[F.count_if(op == o).alias(o) for o in OPERATIONS])


def breakdown_series(log: DataFrame) -> DataFrame:
    """For each day of the log, cumulative events per operation up to that day.

    Per-day counts are aggregated first, so the running sum is a window over
    one row per day.
    """
    running = Window.orderBy(DAY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = _per_day_operation_counts(log)
    cumulative = daily.select(DAY, *[F.sum(o).over(running).alias(o) for o in OPERATIONS])
    stacked = cumulative.select(
        DAY,
        F.explode(F.array(*[F.struct(F.lit(o).alias(OPERATION), F.col(o).cast("bigint").alias("count")) for o in OPERATIONS])).alias("e"),
    )
    return stacked.select(DAY, "e.operation", "e.count").where(F.col("count") > 0)


def daily_events_keyed(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One deciding event per key and day (with the key struct)."""
    decisive = log.select(*same_day_order(log), DAY)
    return smallest_per_group(with_key(decisive, keys), [KEY_STRUCT, DAY], []).select(KEY_STRUCT, *qcols(log.columns))


def snapshot_sizes(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of present keys after replay to each day of the log.

    Each key contributes +1 on the day it appears and -1 on the day it
    disappears; the per-day sums are then accumulated over the days.
    """
    daily = daily_events_keyed(log, keys)
    present = (F.col(OPERATION) != DELETE).cast("int")
    by_key = Window.partitionBy(KEY_STRUCT).orderBy(DAY)
    delta = present - F.coalesce(F.lag(present).over(by_key), F.lit(0))
    per_day = daily.select(DAY, delta.alias("delta")).groupBy(DAY).agg(F.sum("delta").alias("delta"))
    running = Window.orderBy(DAY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(DAY, F.sum("delta").over(running).cast("bigint").alias("addresses"))


def validity_ranges(log: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Versioned history: each INSERT/UPDATE version with ``valid_from`` and ``valid_to`` (exclusive, NULL if current)."""
    daily = daily_events_keyed(log, keys)
    by_key = Window.partitionBy(KEY_STRUCT).orderBy(DAY)
    ranged = daily.withColumn("valid_to", F.lead(DAY).over(by_key))
    return ranged.where(F.col(OPERATION) != DELETE).select(*qcols(payload), F.col(DAY).alias("valid_from"), "valid_to")


def distinct_events(log: DataFrame) -> DataFrame:
    """Each distinct event once (all columns compared, NULL equal to NULL)."""
    return log.dropDuplicates()


def _day_number(c: str = DAY) -> Column:
    return F.datediff(F.col(c), F.lit(dt.date(1970, 1, 1)))


def key_lifecycle(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: first and last change day, distinct events per operation, presence at the end.

    Presence at the end is packed into one number per event (day number times
    two plus a presence bit), so a plain ``max`` finds, on the last day,
    whether any event there is not a DELETE.
    """
    op = F.col(OPERATION)
    packed = _day_number() * 2 + (op != DELETE).cast("int")
    agg = (
        with_key(distinct_events(log), keys)
        .groupBy(KEY_STRUCT)
        .agg(
            F.min(DAY).alias("first_day"),
            F.max(DAY).alias("last_day"),
            F.count_if(op == INSERT).alias("inserts"),
            F.count_if(op == UPDATE).alias("updates"),
            F.count_if(op == DELETE).alias("deletes"),
            F.max(packed).alias("_packed"),
        )
    )
    key_cols = [qcol(k, KEY_STRUCT).alias(k) for k in keys]
    return agg.select(
        *key_cols, "first_day", "last_day", "inserts", "updates", "deletes", (F.col("_packed") % 2 == 1).alias("present_at_end")
    )


def returning_keys(log: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """INSERT events of keys deleted on an earlier day, with whether they came back unchanged."""
    events = with_key(distinct_events(log), keys).withColumn("_dn", _day_number())
    earlier = Window.partitionBy(KEY_STRUCT).orderBy("_dn").rangeBetween(Window.unboundedPreceding, -1)
    values = F.struct(*qcols(payload))
    deletion = F.when(F.col(OPERATION) == DELETE, F.struct(F.col("_dn"), F.col(DAY).alias("deleted_day"), values.alias("v")))
    found = events.withColumn("_del", F.max(deletion).over(earlier)).where((F.col(OPERATION) == INSERT) & F.col("_del").isNotNull())
    key_cols = [qcol(k, KEY_STRUCT).alias(k) for k in keys]
    return found.select(
        *key_cols,
        F.col("_del.deleted_day").alias("deleted_day"),
        F.col(DAY).alias("returned_day"),
        F.coalesce(values == F.col("_del.v"), F.lit(False)).alias("same_values"),
    )


def _issue(kind: str, cond: Column, n: str) -> Column:
    return F.when(cond, F.struct(F.lit(kind).alias("kind"), F.col(n).cast("bigint").alias("count")))


def integrity_issues(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Audit of a stored log per key, day and kind of defect.

    Kinds: ``repeated_event`` (extra identical copies), ``conflicting_events``
    (several distinct events on one day), and events that contradict the state
    before the day: ``delete_of_absent``, ``insert_of_present``,
    ``update_of_absent``.
    """
    op = F.col(OPERATION)
    copies = log.groupBy(*log.columns).count()
    per_day = with_key(copies, keys).groupBy(KEY_STRUCT, DAY).agg(
        (F.sum("count") - F.count("*")).alias("extra"),
        F.count("*").alias("distinct_rows"),
        F.count_if(op == DELETE).alias("n_delete"),
        F.count_if(op == INSERT).alias("n_insert"),
        F.count_if(op == UPDATE).alias("n_update"),
        F.min(F.struct(*[F.col(c) for c in SAME_DAY_ORDER], *qcols(sorted(payload_of(log.columns))))).getField(OPERATION).alias("deciding"),
    )
    by_key = Window.partitionBy(KEY_STRUCT).orderBy(DAY)
    prev = F.lag("deciding").over(by_key)
    present_before = F.coalesce(prev != F.lit(DELETE), F.lit(False))
    with_prev = per_day.withColumn("_present", present_before)
    kinds = F.array(
        _issue("repeated_event", F.col("extra") > 0, "extra"),
        _issue("conflicting_events", F.col("distinct_rows") > 1, "distinct_rows"),
        _issue("delete_of_absent", ~F.col("_present") & (F.col("n_delete") > 0), "n_delete"),
        _issue("insert_of_present", F.col("_present") & (F.col("n_insert") > 0), "n_insert"),
        _issue("update_of_absent", ~F.col("_present") & (F.col("n_update") > 0), "n_update"),
    )
    key_cols = [qcol(k, KEY_STRUCT).alias(k) for k in keys]
    exploded = with_prev.select(*key_cols, DAY, F.explode(F.array_compact(kinds)).alias("i"))
    return exploded.select(*keys, DAY, "i.kind", "i.count")


def compacted(
    log: DataFrame, cutoff: str | dt.date, keys: Sequence[str], payload: Sequence[str], encoding: str = STRICT, added: Sequence[str] = ()
) -> DataFrame:
    """The log with every event up to ``cutoff`` folded into one INSERT per present key, dated ``cutoff``.

    Replaying the result to any day on or after the cutoff gives the same table
    as replaying the original log; events after the cutoff are kept as stored.
    """
    columns = [*payload, *added]
    base = state_with_fingerprint(events_until(log, cutoff), keys, payload, encoding, added).drop(KEY_STRUCT)
    baseline = base.select(*qcols(columns), HASH, F.lit(INSERT).alias(OPERATION), day_literal(cutoff).alias(DAY))
    later = log.where(F.col(DAY) > day_literal(cutoff)).select(*qcols(columns), HASH, OPERATION, DAY)
    return baseline.unionByName(later)
