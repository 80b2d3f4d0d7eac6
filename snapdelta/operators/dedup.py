"""One deterministic row per key.

A dump can carry a key twice: exact repeated lines and, for some keys, a second
line with other values. Keeping an arbitrary row (``dropDuplicates``) can pick a
different survivor on each run and log false updates, so the survivor is the row
with the smallest fingerprint, which depends only on the set of rows.

The survivor is found by an aggregation, ``min(struct(order..., row))`` per
key: Spark computes a partial minimum in each map partition before the shuffle,
so even a key holding a large share of all rows (the NULL key, say) reaches its
reducer as at most one row per map partition. Ties on the ordering columns fall
back to the row's own values, so the survivor never depends on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.functions.columns import HASH, KEY_STRUCT, qcol, qcols


def key_struct(keys: Sequence[str]) -> Column:
    """The key columns packed into one struct; NULL fields compare equal."""
    if not keys:
        raise ValueError("at least one key column is needed")
    return F.struct(*[qcol(k).alias(k) for k in keys])


def with_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumn(KEY_STRUCT, key_struct(keys))


def smallest_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The row of each group that is smallest by ``order`` (ascending; NULL first), then by its own values.

    Output: the group columns, then the other columns in their original order.
    """
    rest = [c for c in df.columns if c not in set(group)]
    keys = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    smallest = F.min(F.struct(*keys, F.struct(*[qcol(c).alias(c) for c in rest]).alias("__row")))
    folded = df.groupBy(*[qcol(g) for g in group]).agg(smallest.alias("__min"))
    return folded.select(*[qcol(g) for g in group], *[F.col("__min.__row").getField(c).alias(c) for c in rest])


def deduplicate_keyed(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = (), order_by: Sequence[Column] = (), keep: Sequence[str] | None = None
) -> DataFrame:
    """Keep, per key (and per ``by`` columns), the row first by ``order_by`` then smallest ``hash_value``.

    The result keeps the key struct column so that a following join on it needs
    no new shuffle. With ``keep``, only those columns and ``hash_value`` are
    shuffled beside the key; Spark can't leave columns out of the minimum itself.
    """
    keyed = with_key(df, keys)
    if keep is not None:
        keyed = keyed.select(*qcols([*by, KEY_STRUCT, *keep, HASH]))
    return smallest_per_group(keyed, [*by, KEY_STRUCT], [*order_by, F.col(HASH)])


def deduplicate(df: DataFrame, keys: Sequence[str], by: Sequence[str] = (), order_by: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the caller's ``order_by`` first, then the smallest fingerprint."""
    return deduplicate_keyed(df, keys, by, order_by).drop(KEY_STRUCT)
