"""Stored snapshot folders: payload plus ``hash_value`` as Parquet.

Columns are always matched by name, so a folder written with its columns in
another order reads back the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snapdelta.functions.columns import HASH


def read_snapshot(spark: SparkSession, path: str, payload: Sequence[str], with_hash: bool = True) -> DataFrame:
    df = spark.read.parquet(path)
    cols = [*payload, HASH] if with_hash else list(payload)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"snapshot at {path} lacks column(s) {missing}")
    return df.select(*cols)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def check_outside(spark: SparkSession, path: str, store: str) -> None:
    """Refuse to write to ``path`` if that would touch the folder ``store``: the same folder, one inside it or one around it.

    Both are first made absolute by their file system, so relative paths and ``..`` don't hide it.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target, kept = (
        str(p.getFileSystem(conf).makeQualified(p).toString()).rstrip("/") + "/" for p in map(jvm.org.apache.hadoop.fs.Path, (path, store))
    )
    if target.startswith(kept) or kept.startswith(target):
        raise ValueError(f"refusing to export into the store ({path} overlaps {store})")
