"""Daily snapshots built from delivered dump rows.

The snapshot of day D is the union, over shards, of the newest file delivered
for D, with one row per key: the one with the smallest fingerprint. Rows are
fingerprinted where they are read, and the deduplication keeps the key struct
so later joins on it reuse the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.functions.columns import ADDRESS_KEY, ADDRESS_PAYLOAD, DUMP_DAY, FILE_ID, KEY_STRUCT, qcols
from snapdelta.functions.fingerprint import STRICT, with_fingerprint
from snapdelta.operators.dedup import deduplicate_keyed, with_key
from snapdelta.sources.deliveries import all_day_rows, day_rows


def snapshot_keyed(
    dumps: DataFrame,
    files: DataFrame,
    day: str | dt.date,
    keys: Sequence[str] = ADDRESS_KEY,
    payload: Sequence[str] = ADDRESS_PAYLOAD,
    encoding: str = STRICT,
    accepted_only: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Snapshot of ``day`` with payload (or only the ``keep`` columns of it), ``hash_value`` and the key struct."""
    rows = day_rows(dumps, files, day, accepted_only).select(*qcols(payload))
    return deduplicate_keyed(with_fingerprint(rows, payload, encoding), keys, keep=keep)


def snapshot(
    dumps: DataFrame,
    files: DataFrame,
    day: str | dt.date,
    keys: Sequence[str] = ADDRESS_KEY,
    payload: Sequence[str] = ADDRESS_PAYLOAD,
    encoding: str = STRICT,
    accepted_only: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Snapshot of ``day``: payload (or only the ``keep`` columns of it) and ``hash_value``, one row per key."""
    return snapshot_keyed(dumps, files, day, keys, payload, encoding, accepted_only, keep).drop(KEY_STRUCT)


def snapshot_keys(dumps: DataFrame, files: DataFrame, day: str | dt.date, keys: Sequence[str] = ADDRESS_KEY) -> DataFrame:
    """Distinct key structs of a day's snapshot; reads only the key columns."""
    rows = day_rows(dumps, files, day).select(*qcols(keys))
    return with_key(rows, keys).select(KEY_STRUCT).distinct()


def file_snapshots(
    dumps: DataFrame, keys: Sequence[str] = ADDRESS_KEY, payload: Sequence[str] = ADDRESS_PAYLOAD, encoding: str = STRICT
) -> DataFrame:
    """One row per delivered file and key: the smallest fingerprint wins; ``file_id`` kept."""
    rows = with_fingerprint(dumps.select(FILE_ID, *qcols(payload)), payload, encoding)
    return deduplicate_keyed(rows, keys, by=[FILE_ID]).drop(KEY_STRUCT)


def daily_states(
    dumps: DataFrame,
    files: DataFrame,
    keys: Sequence[str] = ADDRESS_KEY,
    payload: Sequence[str] = ADDRESS_PAYLOAD,
    encoding: str = STRICT,
    accepted_only: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Every day's snapshot at once: ``dump_day``, key struct, payload (or only the ``keep`` columns of it) and ``hash_value``.

    The rows of all days are read in one scan and deduplicated per key and day
    with a partial top-1 before the shuffle.
    """
    rows = all_day_rows(dumps, files, accepted_only).select(F.col(DUMP_DAY), *qcols(payload))
    return deduplicate_keyed(with_fingerprint(rows, payload, encoding), keys, by=[DUMP_DAY], keep=keep)
