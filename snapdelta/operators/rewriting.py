"""Rewriting a change log so that every event is a real change of its key.

A log may hold repeated, conflicting or impossible events, or more days than are worth
keeping. Both jobs go the same way: first decide in which state each key was at the end
of each day that stays (:func:`repaired_states`, :func:`thinned_states`), then turn the
states into events (:func:`transitions`). Deciding is a ``min`` per key and day, which
Spark aggregates partially before the shuffle, so repeated events of one key cost nothing
there. The window that compares neighbouring days sees one row per key and day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdelta.functions.columns import DAY, DELETE, HASH, INSERT, KEY_STRUCT, OPERATION, UPDATE, qcol, qcols
from snapdelta.functions.fingerprint import STRICT, with_fingerprint
from snapdelta.operators.dedup import smallest_per_group, with_key
from snapdelta.operators.replay import same_day_order


def repaired_states(
    log: DataFrame, keys: Sequence[str], payload: Sequence[str], encoding: str = STRICT, added: Sequence[str] = ()
) -> DataFrame:
    """The event that decides each key's state on each day that has events of it.

    That is the event with the smallest fingerprint; of equal ones, one that isn't a
    DELETE. Fingerprints are recomputed, as a damaged log's stored ones can't be trusted.
    """
    rows = with_fingerprint(log.select(*qcols([*payload, *added]), OPERATION, DAY), payload, encoding, added)
    return smallest_per_group(with_key(rows, keys), [KEY_STRUCT, DAY], [F.col(HASH), F.col(OPERATION) == DELETE])


def weekly_days(days: Iterable[dt.date], before: dt.date) -> dict[dt.date, dt.date]:
    """For each logged day, the day that stands for it: before ``before``, the last logged one of its week (Monday to Sunday)."""
    days = sorted(days)
    last = {d.isocalendar()[:2]: d for d in days if d < before}
    return {d: last[d.isocalendar()[:2]] if d < before else d for d in days}


def thinned_states(
    log: DataFrame,
    kept: dict[dt.date, dt.date],
    keys: Sequence[str],
    payload: Sequence[str],
    encoding: str = STRICT,
    added: Sequence[str] = (),
) -> DataFrame:
    """Each key's state at the end of each kept day on or before which it changed since the kept day before.

    ``kept`` names the kept day that stands for each logged day. Of several events the
    latest day's decides, and within it the same one as in a replay of the log.
    """
    spark = log.sparkSession
    days = spark.createDataFrame(sorted(kept.items()), f"{DAY} date, __kept date")
    decisive = log.select(*same_day_order(log), DAY).join(F.broadcast(days), DAY)  # else a day's events would go to one task
    latest_first = -F.unix_date(F.col(DAY))
    latest = smallest_per_group(with_key(decisive, keys), [KEY_STRUCT, "__kept"], [latest_first])
    states = latest.select(KEY_STRUCT, *qcols([*payload, *added]), OPERATION, F.col("__kept").alias(DAY))
    return with_fingerprint(states, payload, encoding, added)


def transitions(states: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The changes between the successive states of each key.

    ``states`` has one row per key and day (a DELETE: absent after that day); before its
    first one a key is absent. Output: ``columns``, ``hash_value``, ``operation`` and
    ``day``. A DELETE carries the row held before. Days that change nothing have no event.
    """
    by_key = Window.partitionBy(KEY_STRUCT).orderBy(DAY)
    held = F.when(F.col(OPERATION) != DELETE, F.struct(*[qcol(c).alias(c) for c in [*columns, HASH]]))
    pairs = states.select(DAY, held.alias("now"), F.lag(held).over(by_key).alias("before"))
    change = (
        F.when(F.col("before").isNull() & F.col("now").isNotNull(), F.lit(INSERT))
        .when(F.col("before").isNotNull() & F.col("now").isNull(), F.lit(DELETE))
        .when(F.col("now").getField(HASH) != F.col("before").getField(HASH), F.lit(UPDATE))
    )
    events = pairs.select(DAY, change.alias(OPERATION), F.coalesce("now", "before").alias("row")).where(F.col(OPERATION).isNotNull())
    return events.select(*[F.col("row").getField(c).alias(c) for c in [*columns, HASH]], OPERATION, DAY)
