"""Following keys that a publisher renamed between two snapshots.

When communes merge, their addresses get new keys but keep the identifier in another
column. Data filed under the old keys can then be carried over by that identifier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.functions.columns import qcol

KEPT, RENAMED, GONE = "kept", "renamed", "gone"


def key_crosswalk(old: DataFrame, new: DataFrame, key: str, identity: Column) -> DataFrame:
    """One row per key of ``old``: its ``status`` and the ``current_key`` in ``new``.

    ``identity`` is computed from either table's columns; NULL or empty identifies nothing.
    A key that ``new`` has is ``kept``. Otherwise it is ``renamed`` if exactly one key that
    only ``new`` has carries the same identity, and else ``gone``. Keys are unique on each
    side; rows whose key is NULL are left out. Identities that many new keys share are
    counted before the join, which so meets one row per identity.
    """
    before = old.where(qcol(key).isNotNull()).select(qcol(key).alias("old_key"), F.nullif(identity, F.lit("")).alias("identity"))
    after = new.where(qcol(key).isNotNull()).select(qcol(key).alias("new_key"), F.nullif(identity, F.lit("")).alias("identity"))
    paired = before.join(after.select("new_key"), F.col("old_key") == F.col("new_key"), "left")
    only_new = after.where(F.col("identity").isNotNull()).join(before, F.col("old_key") == F.col("new_key"), "left_anti")
    unique = only_new.groupBy("identity").agg(F.min("new_key").alias("renamed_to"), F.count("*").alias("n")).where("n = 1")
    found = paired.join(unique.select("identity", "renamed_to"), "identity", "left")
    status = F.when(F.col("new_key").isNotNull(), KEPT).when(F.col("renamed_to").isNotNull(), RENAMED).otherwise(GONE)
    return found.select(F.col("old_key").alias(key), status.alias("status"), F.coalesce("new_key", "renamed_to").alias("current_key"))
