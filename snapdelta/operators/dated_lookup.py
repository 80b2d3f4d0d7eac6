"""The state of many keys, each on a date of its own, from one change log.

Time travel rebuilds the whole table for one day. Records that carry their own dates
would need one such table per date. Here the log and the distinct (key, date) pairs that
are asked for are put on one timeline per key, where each pair takes the last event before
it. The records themselves are then joined to the answers, so a key that very many
records name is asked for once per date, and adaptive execution can split its records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdelta.functions.columns import DAY, DELETE, KEY_STRUCT, OPERATION, qcol, qcols
from snapdelta.functions.fingerprint import STRICT
from snapdelta.operators.dedup import with_key
from snapdelta.operators.rewriting import repaired_states

LAST_CHANGE = "last_change"


def rows_on_dates(
    records: DataFrame, date: str, log: DataFrame, keys: Sequence[str], payload: Sequence[str], encoding: str = STRICT
) -> DataFrame:
    """Each record with the row that its key had on the record's ``date`` (inclusive).

    Adds ``last_change``, the day of the event that put the row there, and the payload
    columns except the keys. They are NULL where the key was absent on that date, and for
    records whose keys or date are NULL. Of several events on one day the one with the
    smallest fingerprint decides, as in :func:`~snapdelta.operators.rewriting.repaired_states`.
    Payload columns must not be among the records' columns, keys excepted.
    """
    values = [c for c in payload if c not in set(keys)]
    known = F.lit(True)
    for c in [*keys, date]:
        known = known & qcol(c).isNotNull()
    asked = with_key(records.where(known), keys).select(KEY_STRUCT, qcol(date).alias(DAY)).distinct()
    events = repaired_states(log, keys, payload, encoding)
    event = F.struct(DAY, OPERATION, *[qcol(c).alias(c) for c in values]).alias("event")
    timeline = events.select(KEY_STRUCT, DAY, event, F.lit(False).alias("asked")).unionByName(
        asked.select(KEY_STRUCT, DAY, F.lit(True).alias("asked")), allowMissingColumns=True
    )
    so_far = Window.partitionBy(KEY_STRUCT).orderBy(DAY, "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = timeline.withColumn("event", F.last("event", ignorenulls=True).over(so_far)).where("asked")
    present = found.where(F.col("event").getField(OPERATION) != DELETE)
    answers = present.select(F.col(KEY_STRUCT), F.col(DAY).alias("__date"), "event")
    keyed = with_key(records, keys).withColumn("__date", qcol(date))
    joined = keyed.join(answers, [KEY_STRUCT, "__date"], "left")
    return joined.select(
        *qcols(records.columns),
        F.col("event").getField(DAY).alias(LAST_CHANGE),
        *[F.col("event").getField(c).alias(c) for c in values],
    )
