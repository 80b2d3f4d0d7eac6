"""Row fingerprints.

A fingerprint summarises the payload of a row so that two versions of a key can
be compared with one string comparison instead of 19 column comparisons.

Two encodings exist:

* ``strict`` (the default): for every payload column in ascending name order,
  ``'<length>:<value>'``, or ``'N'`` for NULL, concatenated and hashed with
  SHA-256. The length prefix makes the encoding unambiguous: a value moving into
  a neighbouring NULL column, or across a separator, changes the digest.
* ``concat`` (legacy): SHA-256 of the non-NULL values in ascending name order
  joined by ``'||'``. This reproduces digests written by older stores, but it
  cannot see a value moving into a neighbouring NULL column.

Columns that were added to a table later don't belong to the digest of the original
ones. Where they hold values, a digest of their own follows it after a colon, so a row
without any keeps the fingerprint it had before, and rows sort by the original columns.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdelta.functions.columns import HASH, payload_of, qcol

STRICT = "strict"
CONCAT = "concat"
ENCODINGS = (STRICT, CONCAT)

# Separator of the legacy digest.
LEGACY_SEPARATOR = "||"


def _as_text(c: Column, dtype: T.DataType | None) -> Column:
    """Text form of a payload value: strings as they are, binary as hex, nested values as JSON."""
    if dtype is None or isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    if isinstance(dtype, (T.StructType, T.MapType, T.ArrayType)):
        return F.to_json(
            c,
            {
                "ignoreNullFields": "false",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            },
        )
    return c.cast("string")


def strict_fingerprint(columns: Iterable[str], types: dict[str, T.DataType] | None = None) -> Column:
    """Unambiguous SHA-256 fingerprint over ``columns`` (order given is irrelevant)."""
    types = types or {}
    pieces = []
    for name in sorted(columns):
        v = _as_text(qcol(name), types.get(name))
        pieces.append(F.when(v.isNull(), F.lit("N")).otherwise(F.concat(F.length(v).cast("string"), F.lit(":"), v)))
    if not pieces:
        raise ValueError("a fingerprint needs at least one column")
    return F.sha2(F.concat(*pieces), 256)


def concat_fingerprint(columns: Iterable[str], types: dict[str, T.DataType] | None = None) -> Column:
    """Legacy SHA-256 of the non-NULL values joined by ``'||'`` in ascending name order."""
    types = types or {}
    values = [_as_text(qcol(name), types.get(name)) for name in sorted(columns)]
    if not values:
        raise ValueError("a fingerprint needs at least one column")
    return F.sha2(F.concat_ws(LEGACY_SEPARATOR, *values), 256)


def fingerprint(columns: Iterable[str], encoding: str = STRICT, types: dict[str, T.DataType] | None = None) -> Column:
    if encoding == STRICT:
        return strict_fingerprint(columns, types)
    if encoding == CONCAT:
        return concat_fingerprint(columns, types)
    raise ValueError(f"unknown fingerprint encoding {encoding!r}; use one of {ENCODINGS}")


def added_values_digest(columns: Iterable[str]) -> Column:
    """``':'`` and a digest of the added columns that hold a value, or an empty text if none does."""
    pieces = [F.concat(F.lit(f"{len(c)}:{c}"), F.length(qcol(c)).cast("string"), F.lit(":"), qcol(c)) for c in sorted(columns)]
    held = F.concat_ws("", *pieces)
    return F.when(held == "", F.lit("")).otherwise(F.concat(F.lit(":"), F.sha2(held, 256)))


def with_fingerprint(
    df: DataFrame, payload: Iterable[str] | None = None, encoding: str = STRICT, added: Iterable[str] = ()
) -> DataFrame:
    """Add (or replace) ``hash_value`` computed over the payload columns, and over columns ``added`` later."""
    cols = list(payload) if payload is not None else payload_of(df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    digest = fingerprint(cols, encoding, types)
    added = list(added)
    return df.withColumn(HASH, F.concat(digest, added_values_digest(added)) if added else digest)


def ensure_fingerprint(
    df: DataFrame, payload: Iterable[str] | None = None, encoding: str = STRICT, rehash: bool = False
) -> DataFrame:
    """Reuse a stored ``hash_value`` if the table has one, else compute it.

    The decision is made per table from its schema. ``rehash=True`` recomputes
    even a stored value, which is needed when the stored digests use another
    encoding than the one they are compared with.
    """
    if HASH in df.columns and not rehash:
        return df
    return with_fingerprint(df, payload, encoding)
