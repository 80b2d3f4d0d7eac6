"""Grouped statistics of a snapshot: totals, departments, top groups and summaries.

Everything is derived from one small intermediate, the row count per
``(group, code)`` pair, computed with partial aggregation before the shuffle:
a group holding most rows (one large department) reaches its reducer already
aggregated. The group table that follows has one row per department, so the
final top-k, ordering and summary steps run on a tiny input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdelta.functions.codes import DEPARTMENT, department

ADDRESSES = "addresses"
COMMUNES = "communes"


def code_counts(snapshot: DataFrame, code: str, group: Column | None = None) -> DataFrame:
    """Rows per ``(departement, code)``; the group defaults to the first two characters of the code."""
    g = group if group is not None else department(code)
    return snapshot.groupBy(g.alias(DEPARTMENT), F.col(code)).agg(F.count("*").alias("n"))


def group_stats(counts: DataFrame, code: str) -> DataFrame:
    """Per group: rows and distinct non-NULL codes (0 for the NULL group)."""
    return counts.groupBy(DEPARTMENT).agg(
        F.sum("n").cast("bigint").alias(ADDRESSES), F.count(code).cast("bigint").alias(COMMUNES)
    )


def department_stats(snapshot: DataFrame, code: str, group: Column | None = None) -> DataFrame:
    return group_stats(code_counts(snapshot, code, group), code)


def totals(counts: DataFrame, code: str) -> DataFrame:
    """Total rows and distinct codes, NULL counting as one code."""
    return counts.agg(F.sum("n").cast("bigint").alias(ADDRESSES), F.count(F.lit(1)).cast("bigint").alias(COMMUNES))


def _order() -> list[Column]:
    return [F.desc(ADDRESSES), F.asc_nulls_first(DEPARTMENT)]


def top_groups(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` groups with most rows, ties by group code ascending with NULL first, ranked from 1."""
    top = stats.orderBy(*_order()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*_order())).alias("rank"), DEPARTMENT, ADDRESSES, COMMUNES)


def sorted_groups(stats: DataFrame) -> DataFrame:
    """All groups with their 1-based position in ascending group order (NULL first)."""
    order = Window.orderBy(F.asc_nulls_first(DEPARTMENT))
    return stats.select(F.row_number().over(order).alias("position"), DEPARTMENT, ADDRESSES, COMMUNES)


def summary(stats: DataFrame) -> DataFrame:
    """How many groups, and the mean, minimum and maximum group size, over all groups."""
    return stats.agg(
        F.count("*").alias("departments"),
        F.avg(ADDRESSES).alias("avg_addresses"),
        F.min(ADDRESSES).alias("min_addresses"),
        F.max(ADDRESSES).alias("max_addresses"),
    )


def formatted(summary_df: DataFrame) -> DataFrame:
    """Print-ready summary: sizes rounded half to even and written with thousands separators."""
    return summary_df.select(
        "departments",
        *[F.format_number(F.col(c).cast("double"), 0).alias(c) for c in ("avg_addresses", "min_addresses", "max_addresses")],
    )


def report(counts: DataFrame, code: str, k: int = 10) -> DataFrame:
    """One row: totals, the summary over all groups and the top ``k`` groups as an array.

    Everything folds from the group table in one aggregation: the distinct
    codes overall are the distinct codes of each group plus one for the NULL
    code, which exists exactly when the NULL group does. Collecting the group
    list is bounded by the number of departments.
    """
    stats = group_stats(counts, code)
    ranked = F.sort_array(F.collect_list(F.struct((-F.col(ADDRESSES)).alias("neg"), F.col(DEPARTMENT), F.col(COMMUNES))))
    folded = stats.agg(
        F.sum(ADDRESSES).cast("bigint").alias(ADDRESSES),
        (F.sum(COMMUNES) + F.count_if(F.col(DEPARTMENT).isNull())).cast("bigint").alias(COMMUNES),
        F.count("*").alias("departments"),
        F.avg(ADDRESSES).alias("avg_addresses"),
        F.min(ADDRESSES).alias("min_addresses"),
        F.max(ADDRESSES).alias("max_addresses"),
        F.slice(ranked, 1, k).alias("_top"),
    )
    top = F.transform(
        F.col("_top"),
        lambda e: F.struct(
            e[DEPARTMENT].alias(DEPARTMENT), (-e["neg"]).cast("bigint").alias(ADDRESSES), e[COMMUNES].cast("bigint").alias(COMMUNES)
        ),
    )
    return folded.select(ADDRESSES, COMMUNES, "departments", "avg_addresses", "min_addresses", "max_addresses", top.alias("top_departments"))
