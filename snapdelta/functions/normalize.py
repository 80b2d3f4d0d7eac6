"""Text normalisation used to tell real changes from formatting noise.

Spark has no Unicode normalisation function, so NFC is a vectorised pandas UDF.
It is only ever applied to the small set of rows already known to differ, never
to a whole dump.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Coordinate columns: compared as decimal numbers when both sides parse.
NUMERIC_COLUMNS: tuple[str, ...] = ("x", "y", "long", "lat")

# Wide enough for projected metres and six-decimal degrees.
NUMERIC_TYPE = "decimal(38,12)"


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each value; NULL stays NULL."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def normalized_text(c: Column) -> Column:
    """Trim surrounding spaces, NFC-normalise and turn the empty string into NULL."""
    t = nfc(F.trim(c))
    return F.when(t == F.lit(""), F.lit(None).cast("string")).otherwise(t)


def same_normalized(old: Column, new: Column, numeric: bool) -> Column:
    """True when two raw values are equal after normalisation (NULL equal to NULL)."""
    a, b = normalized_text(old), normalized_text(new)
    if not numeric:
        return a.eqNullSafe(b)
    da, db = a.try_cast(NUMERIC_TYPE), b.try_cast(NUMERIC_TYPE)
    return F.when(da.isNotNull() & db.isNotNull(), da == db).otherwise(a.eqNullSafe(b))
