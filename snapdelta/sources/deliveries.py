"""Which delivered files make up a day's dump.

A day's dump arrives as one file per shard. A shard may be redelivered (a
corrected file replaces a truncated one), and a day may arrive late, after a
later day. The manifest (``dump_files``) is bounded by the number of deliveries,
not by the number of rows, so every operation on it is cheap; the join that
applies it to ``address_dumps`` is a semi-join whose small side Spark broadcasts
when its measured size is under the broadcast threshold and sort-merges
otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdelta.functions.columns import DUMP_DAY, FILE_ID, RECEIVED_AT, SHARD
from snapdelta.sources.tables import as_day

# Delivery statuses.
INTEGRATED = "integrated"
SUPERSEDED = "superseded"
REJECTED_LATE = "rejected_late"


def late_files(files: DataFrame) -> DataFrame:
    """Manifest with a boolean ``late``: some file with a later day was received strictly earlier.

    Arrivals at the same instant are grouped first, so the running maximum of
    ``dump_day`` over the preceding groups covers exactly the strictly earlier
    files; ordering uses the zone-free arrival time itself. The manifest has one
    row per delivered file, so the single ordered partition stays small
    whatever the data size.
    """
    instants = files.groupBy(RECEIVED_AT).agg(F.max(DUMP_DAY).alias("_day_max"))
    earlier = Window.orderBy(RECEIVED_AT).rowsBetween(Window.unboundedPreceding, -1)
    seen = instants.select(RECEIVED_AT, F.max("_day_max").over(earlier).alias("_seen"))
    tagged = files.join(seen, RECEIVED_AT, "left")
    return tagged.withColumn("late", F.coalesce(F.col("_seen") > F.col(DUMP_DAY), F.lit(False))).drop("_seen")


def delivery_status(files: DataFrame) -> DataFrame:
    """Manifest with ``status``: integrated, superseded by a later redelivery, or rejected as late.

    Of files received at the same instant none supersedes the other.
    """
    tagged = late_files(files)
    newest = F.max(RECEIVED_AT).over(Window.partitionBy(SHARD, DUMP_DAY, "late"))
    status = (
        F.when(F.col("late"), F.lit(REJECTED_LATE))
        .when(F.col(RECEIVED_AT) < newest, F.lit(SUPERSEDED))
        .otherwise(F.lit(INTEGRATED))
    )
    return tagged.withColumn("status", status).drop("late")


def last_day_files(files: DataFrame) -> DataFrame:
    """Manifest rows of the latest dump day, decided inside the plan (no round trip to the driver)."""
    last = files.agg(F.max(DUMP_DAY).alias(DUMP_DAY))
    return files.join(last, DUMP_DAY, "left_semi")


def latest_files(files: DataFrame, days: Iterable[str | dt.date | None] | None = None, accepted_only: bool = False) -> DataFrame:
    """``(file_id, shard, dump_day)`` of the newest file per shard and day.

    ``days=[None]`` selects the latest dump day. With ``accepted_only``, late
    files are dropped first, so a day's newest accepted file is chosen.
    """
    f = files
    if accepted_only:
        f = late_files(f).where(~F.col("late"))
    if days is not None:
        days = list(days)
        if days == [None]:
            f = last_day_files(f)
        else:
            f = f.where(F.col(DUMP_DAY).isin([as_day(d) for d in days]))
    newest_first = Window.partitionBy(SHARD, DUMP_DAY).orderBy(F.desc(RECEIVED_AT), F.desc(FILE_ID))
    return (
        f.withColumn("_rank", F.row_number().over(newest_first))
        .where(F.col("_rank") == 1)
        .select(FILE_ID, SHARD, DUMP_DAY)
    )


def day_file_ids(files: DataFrame, day: str | dt.date | None, accepted_only: bool = False) -> list[int]:
    """Ids of the files making up one day: at most one per shard, so a short list."""
    return sorted(r[0] for r in latest_files(files, [day], accepted_only).select(FILE_ID).collect())


def day_rows(dumps: DataFrame, files: DataFrame, day: str | dt.date | None, accepted_only: bool = False) -> DataFrame:
    """Delivered rows of one day (``None``: the latest): the newest file of each shard. Keeps ``file_id``.

    The file ids are resolved first (one per shard), so the scan gets an
    ``In(file_id, ...)`` filter: Parquet skips row groups of other deliveries,
    and a table partitioned by ``file_id`` reads only the chosen folders.
    """
    return dumps.where(F.col(FILE_ID).isin(day_file_ids(files, day, accepted_only)))


def all_day_rows(dumps: DataFrame, files: DataFrame, accepted_only: bool = False) -> DataFrame:
    """Delivered rows of every day, tagged with ``dump_day``: the newest file per shard and day."""
    chosen = latest_files(files, None, accepted_only).select(FILE_ID, DUMP_DAY)
    return dumps.join(chosen, FILE_ID, "inner")


def parts_in_force(parts: DataFrame, part: str) -> DataFrame:
    """Which file holds each part of the table on each dump day: ``(file_id, part, dump_day)``.

    ``parts`` lists what was sent: the manifest's columns and the column ``part``, which names
    the part of the shard (a department, say) that a file holds. What was sent last stays in
    force until the same part is sent again, so a part that is missing on a day is carried
    forward. The result has one row per part and day.
    """
    calendar = parts.select(DUMP_DAY).distinct().withColumn("_n", F.row_number().over(Window.orderBy(DUMP_DAY)))
    newest = Window.partitionBy(SHARD, part, DUMP_DAY).orderBy(F.desc(RECEIVED_AT), F.desc(FILE_ID))
    sent = parts.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").join(calendar, DUMP_DAY)
    following = F.lead("_n").over(Window.partitionBy(SHARD, part).orderBy("_n"))
    last = F.max("_n").over(Window.partitionBy())
    held = sent.select(FILE_ID, part, F.col("_n").alias("_from"), F.coalesce(following - 1, last).alias("_to"))
    return held.select(FILE_ID, part, F.explode(F.sequence("_from", "_to")).alias("_n")).join(calendar, "_n").drop("_n")


def dump_days(files: DataFrame) -> DataFrame:
    """Each dump day with a file, its previous and next dump day.

    One row per day, so the ordered window stays small.
    """
    order = Window.orderBy(DUMP_DAY)
    days = files.select(DUMP_DAY).distinct()
    return days.select(
        F.col(DUMP_DAY),
        F.lag(DUMP_DAY).over(order).alias("previous_day"),
        F.lead(DUMP_DAY).over(order).alias("next_day"),
    )


def unknown_files(dumps: DataFrame, files: DataFrame) -> DataFrame:
    """``file_id`` values of delivered rows that the manifest does not list."""
    return dumps.select(FILE_ID).distinct().join(files.select(FILE_ID), FILE_ID, "left_anti")
