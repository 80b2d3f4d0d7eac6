"""Comparing the table that a change log gives back with the dumps it was made from."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdelta.functions.columns import DAY, DELETE, DUMP_DAY, HASH, KEY_STRUCT, OPERATION
from snapdelta.functions.fingerprint import STRICT
from snapdelta.operators.rewriting import repaired_states


def compare_with_log(
    states: DataFrame,
    log: DataFrame,
    days: Sequence[dt.date],
    keys: Sequence[str],
    payload: Sequence[str],
    encoding: str = STRICT,
    added: Sequence[str] = (),
) -> DataFrame:
    """For each day, how the replayed table differs from the day's snapshot.

    ``states`` holds the snapshots (``dump_day``, key struct, ``hash_value``) of ``days``.
    Output per day: ``addresses`` in its snapshot, ``missing`` keys
    (only there), ``surplus`` keys (only in the replay), ``different`` ones and whether the
    replay is ``complete``. All days are compared in one pass: a version of a key counts for
    every day from its event to the next one, so no day is replayed on its own, and only
    keys and fingerprints, recomputed from the log's rows, are shuffled.
    """
    events = repaired_states(log, keys, payload, encoding, added).select(KEY_STRUCT, DAY, HASH, OPERATION)
    until = F.lead(DAY).over(Window.partitionBy(KEY_STRUCT).orderBy(DAY))
    versions = events.withColumn("until", until).where(F.col(OPERATION) != DELETE)
    in_force = F.filter(F.array(*[F.lit(d) for d in days]), lambda d: (d >= F.col(DAY)) & (F.col("until").isNull() | (d < F.col("until"))))
    replayed = versions.select(KEY_STRUCT, HASH, F.explode(in_force).alias(DUMP_DAY))
    both = (
        states.select(DUMP_DAY, KEY_STRUCT, F.col(HASH).alias("dumped"), F.lit(None).cast("string").alias("logged"))
        .unionByName(replayed.select(DUMP_DAY, KEY_STRUCT, F.lit(None).cast("string").alias("dumped"), F.col(HASH).alias("logged")))
        .groupBy(DUMP_DAY, KEY_STRUCT)
        .agg(F.max("dumped").alias("dumped"), F.max("logged").alias("logged"))
    )
    counts = both.groupBy(DUMP_DAY).agg(
        F.count("dumped").alias("addresses"),
        F.count_if(F.col("logged").isNull()).alias("missing"),
        F.count_if(F.col("dumped").isNull()).alias("surplus"),
        F.count_if(F.col("dumped") != F.col("logged")).alias("different"),
    )
    numbers = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("addresses", "missing", "surplus", "different")]
    listed = log.sparkSession.createDataFrame([(d,) for d in days], f"{DUMP_DAY} date")
    report = listed.join(counts, DUMP_DAY, "left").select(F.col(DUMP_DAY).alias(DAY), *numbers)
    return report.withColumn("complete", F.col("missing") + F.col("surplus") + F.col("different") == 0)
