"""Changes across a whole series of daily snapshots in one pass.

Diffing each pair of consecutive days separately would read the dumps once per
day. Instead every day's snapshot is built in one scan, and a single window per
key, ordered by day, compares each version's fingerprint with the key's
previous one:

* a key present on D but not on the previous dump day is an INSERT on D;
* present on both with another fingerprint, an UPDATE on D;
* present on P but not on the next dump day, a DELETE on that next day,
  carrying the row of P.

The calendar of dump days is one row per day and joins as a broadcast. Spark can't tell
its size, so it is told to: otherwise all rows of a day would be sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdelta.functions.columns import DAY, DELETE, DUMP_DAY, HASH, INSERT, KEY_STRUCT, OPERATION, UPDATE, qcol, qcols

PREVIOUS = "previous_values"
PREVIOUS_DAY = "previous_day"
BACK_TO = "back_to"


def series_changes(
    states: DataFrame,
    calendar: DataFrame,
    payload: Sequence[str],
    with_back_to: bool = False,
    attach: Sequence[str] | None = None,
    with_previous: bool = False,
) -> DataFrame:
    """Every change between consecutive dump days.

    ``states``: ``dump_day``, key struct, payload and ``hash_value`` (one row per
    key and day). ``calendar``: ``dump_day``, ``previous_day``, ``next_day``.

    The window that finds the changes carries only the key, the day and the
    fingerprint; payload columns are joined back to the changed rows only, and
    only those named in ``attach`` (all payload by default, none with ``[]``).
    The join needs no shuffle of ``states``, which is already partitioned by
    day and key.

    Output: key struct, ``day``, ``previous_day``, ``operation``, the attached
    columns and ``hash_value`` of the row (the old row for a DELETE). With
    ``with_previous``, updates also get ``previous_values`` (a struct of the old
    payload); with ``with_back_to``, updates get ``back_to``: the latest earlier
    day on which the key had the new fingerprint.
    """
    cols = list(payload) if attach is None else list(attach)
    by_key = Window.partitionBy(KEY_STRUCT).orderBy(DUMP_DAY)
    s = states.select(KEY_STRUCT, DUMP_DAY, HASH).join(F.broadcast(calendar), DUMP_DAY).select(
        KEY_STRUCT,
        DUMP_DAY,
        PREVIOUS_DAY,
        "next_day",
        HASH,
        F.lag(DUMP_DAY).over(by_key).alias("_key_prev_day"),
        F.lag(HASH).over(by_key).alias("_prev_hash"),
        F.lead(DUMP_DAY).over(by_key).alias("_key_next_day"),
    )
    if with_back_to:
        same_version = Window.partitionBy(KEY_STRUCT, HASH).orderBy(DUMP_DAY)
        s = s.withColumn(BACK_TO, F.lag(DUMP_DAY).over(same_version))
    else:
        s = s.withColumn(BACK_TO, F.lit(None).cast("date"))
    continued = F.col("_key_prev_day") == F.col(PREVIOUS_DAY)
    own = (
        F.when(F.col(PREVIOUS_DAY).isNull(), F.lit(None).cast("string"))
        .when(F.col("_key_prev_day").isNull() | ~continued, F.lit(INSERT))
        .when(F.col("_prev_hash") != F.col(HASH), F.lit(UPDATE))
    )
    gone = F.col("next_day").isNotNull() & (F.col("_key_next_day").isNull() | (F.col("_key_next_day") != F.col("next_day")))
    event_own = F.when(
        own.isNotNull(),
        F.struct(
            F.col(DUMP_DAY).alias(DAY),
            F.col(PREVIOUS_DAY),
            own.alias(OPERATION),
            F.col(DUMP_DAY).alias("_row_day"),
            F.when(own == UPDATE, F.col(BACK_TO)).alias(BACK_TO),
        ),
    )
    event_gone = F.when(
        gone,
        F.struct(
            F.col("next_day").alias(DAY),
            F.col(DUMP_DAY).alias(PREVIOUS_DAY),
            F.lit(DELETE).alias(OPERATION),
            F.col(DUMP_DAY).alias("_row_day"),
            F.lit(None).cast("date").alias(BACK_TO),
        ),
    )
    events = s.select(KEY_STRUCT, F.explode(F.array_compact(F.array(event_own, event_gone))).alias("_e")).select(
        KEY_STRUCT, "_e.*"
    )
    out = [KEY_STRUCT, DAY, PREVIOUS_DAY, OPERATION]
    if cols:
        rows = states.select(KEY_STRUCT, F.col(DUMP_DAY).alias("_row_day"), *qcols(cols), HASH)
        events = events.join(rows, [KEY_STRUCT, "_row_day"])
        out += [*qcols(cols), HASH]
    if with_previous:
        before = states.select(
            KEY_STRUCT, F.col(DUMP_DAY).alias("_before_day"), F.struct(*[qcol(c).alias(c) for c in payload]).alias(PREVIOUS)
        )
        keep = F.when(F.col(OPERATION) == UPDATE, F.col(PREVIOUS_DAY))
        events = events.withColumn("_before_day", keep).join(before, [KEY_STRUCT, "_before_day"], "left")
        out.append(PREVIOUS)
    if with_back_to:
        out.append(BACK_TO)
    return events.select(*out)


def counts_per_day(changes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Insertions, deletions and updates for every dump day after the first; quiet days give zeros."""
    op = F.col(OPERATION)
    counts = changes.groupBy(DAY).agg(
        F.count_if(op == INSERT).alias("insertions"),
        F.count_if(op == DELETE).alias("deletions"),
        F.count_if(op == UPDATE).alias("updates"),
    )
    days = calendar.where(F.col(PREVIOUS_DAY).isNotNull()).select(F.col(DUMP_DAY).alias(DAY), PREVIOUS_DAY)
    joined = days.join(counts, DAY, "left")
    return joined.select(
        DAY, PREVIOUS_DAY, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("insertions", "deletions", "updates")]
    )

