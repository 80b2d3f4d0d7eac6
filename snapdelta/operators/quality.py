"""Defects of delivered dump files, measured before integration.

Distinct payloads are counted by aggregating identical rows first (partial
aggregation before the shuffle collapses repeated lines where they are read),
then per key, then per file; each step shrinks the data, and a file or key
holding a large share of the rows arrives at its reducer pre-aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.functions.columns import FILE_ID
from snapdelta.functions.normalize import nfc

# A value made only of spaces (and not empty).
BLANK_PATTERN = "^ +$"


def _count_where(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def payload_copies(dumps: DataFrame, payload: Sequence[str]) -> DataFrame:
    """Each distinct ``(file_id, payload)`` with its number of copies."""
    return dumps.groupBy(FILE_ID, *payload).agg(F.count("*").alias("copies"))


def key_payloads(copies: DataFrame, key: str) -> DataFrame:
    """Per ``(file_id, key)``: rows and distinct payloads."""
    return copies.groupBy(FILE_ID, key).agg(
        F.sum("copies").cast("bigint").alias("rows"), F.count("*").cast("bigint").alias("distinct_payloads")
    )


def duplicate_keys(dumps: DataFrame, key: str, payload: Sequence[str]) -> DataFrame:
    """Keys occurring more than once in one file, with rows and distinct payloads (NULL is one key)."""
    per_key = key_payloads(payload_copies(dumps, payload), key)
    return per_key.where(F.col("rows") > 1)


def file_quality(dumps: DataFrame, files: DataFrame, key: str, payload: Sequence[str]) -> DataFrame:
    """Per delivered file: rows, distinct keys, NULL-key rows, repeated rows, conflicting keys, empty and blank values."""
    copies = payload_copies(dumps, payload)
    empties = sum(_count_where(F.col(c) == "") for c in payload)
    blanks = sum(_count_where(F.col(c).rlike(BLANK_PATTERN)) for c in payload)
    per_key = copies.groupBy(FILE_ID, key).agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.sum(empties * F.col("copies")).alias("empty_values"),
        F.sum(blanks * F.col("copies")).alias("blank_values"),
    )
    per_file = per_key.groupBy(FILE_ID).agg(
        F.sum("rows").alias("rows"),
        F.count(key).alias("distinct_keys"),
        F.sum(F.when(F.col(key).isNull(), F.col("rows")).otherwise(0)).alias("null_key_rows"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
        F.count_if(F.col("distinct_rows") > 1).alias("conflicting_keys"),
        F.sum("empty_values").alias("empty_values"),
        F.sum("blank_values").alias("blank_values"),
    )
    measures = ["rows", "distinct_keys", "null_key_rows", "repeated_rows", "conflicting_keys", "empty_values", "blank_values"]
    joined = files.select(FILE_ID).join(per_file, FILE_ID, "left")
    return joined.select(FILE_ID, *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures])


def name_variants(dumps: DataFrame, code: str, name: str) -> DataFrame:
    """Codes spelled with more than one name (byte-exact), the sorted names and the count after NFC.

    Names are made distinct per code first, so the per-code lists hold only
    the few spellings of one commune, and NFC runs once per distinct name.
    """
    distinct = dumps.where(F.col(code).isNotNull() & F.col(name).isNotNull()).select(code, name).distinct()
    normalised = distinct.withColumn("_nfc", nfc(F.col(name)))
    per_code = normalised.groupBy(code).agg(
        F.array_sort(F.collect_list(name)).alias("names"),
        F.count("*").alias("_n"),
        F.count_distinct("_nfc").cast("bigint").alias("nfc_names"),
    )
    return per_code.where(F.col("_n") > 1).select(code, "names", "nfc_names")
