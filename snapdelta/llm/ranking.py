"""Numbering rows in a global order without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdelta.sources.workspace import scratch

# monotonically_increasing_id counts within a partition in the lower 33 bits.
PARTITION_BITS = 33


def with_position(rows: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add each row's place (1, 2, 3, ...) in ``order``, which should leave no ties.

    The sorted rows are written with their place in their partition. A partition's first place
    follows from the sizes of those before it, which are one row per partition.
    """
    spark = rows.sparkSession
    path = scratch(spark, "ranking")
    rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    written = spark.read.parquet(path)
    part = F.shiftright("_at", PARTITION_BITS)
    sizes = written.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    earlier = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    bases = sizes.select("_part", F.coalesce(earlier, F.lit(0)).alias("_base"))
    placed = written.withColumn("_part", part).join(bases, "_part")
    within = F.col("_at") - F.shiftleft(F.col("_part"), PARTITION_BITS)
    return placed.select(*rows.columns, (F.col("_base") + within + 1).alias(name))
