"""Approximate distinct counts, shares and quantiles.

HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna
(``percentile_approx``) keep a fixed-size sketch per group, merged across
partitions, so their memory does not grow with the rows. Their error bounds are
set here so that the estimates stay well inside 5% (distinct counts) and 1% of
rank (quantiles).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01

# Accuracy of the quantile sketches: the rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(c: Column | str) -> Column:
    return F.approx_count_distinct(c, DISTINCT_RSD).cast("double")


def distinct_per_group(df: DataFrame, group: Column, value: str, name: str) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per group."""
    return df.groupBy(group).agg(distinct_estimate(value).alias(name))


def shares(df: DataFrame, column: str, at_least: float) -> DataFrame:
    """Values holding at least ``at_least`` of all rows, with their share (NULL is a value).

    The per-value counts are exact and cheap: partial aggregation reduces each
    partition to one row per value before the shuffle, so even a value holding
    a large share of the rows costs no skew. The grand total is a scalar
    subquery over the same aggregate, so no single task sees every value.
    """
    counts = df.groupBy(column).agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    with_share = counts.select(column, (F.col("n") / total).alias("est_share"))
    return with_share.where(F.col("est_share") >= F.lit(at_least))


def quantiles_per_group(df: DataFrame, group: str, value: str, probs: tuple[float, ...], names: tuple[str, ...]) -> DataFrame:
    """Approximate quantiles of ``value`` within each group."""
    q = F.percentile_approx(F.col(value).cast("double"), list(probs), QUANTILE_ACCURACY)
    return df.groupBy(group).agg(q.alias("_q")).select(group, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])
