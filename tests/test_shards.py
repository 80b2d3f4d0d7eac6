"""Days delivered as several shards, one of them redelivered (made-up deliveries)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rows import address, frame
from snapdelta.functions.columns import ADDRESS_PAYLOAD, FILE_ID
from snapdelta.operators.snapshots import snapshot
from snapdelta.plans.store import ChangeStore
from snapdelta.sources.deliveries import delivery_status

# (file_id, shard, day, hour received, rows); file 3 corrects shard 1 of day 1
# and drops its NULL-key row; both shards carry a NULL-key row on day 1.
FILES = [
    (1, 0, 1, 6, [address("a1", "01001", "1"), address(None, "01001", "n0")]),
    (2, 1, 1, 6, [address("b1", "02001", "1"), address(None, "02001", "n1")]),
    (3, 1, 1, 9, [address("b1", "02001", "2"), address("b2", "02001", "3")]),
    (4, 0, 2, 30, [address("a1", "01001", "1")]),
    (5, 1, 2, 31, [address("b2", "02001", "3")]),
]


def tables(spark):
    dumps = None
    for fid, _, _, _, rows in FILES:
        part = frame(spark, rows).select(F.lit(fid).cast("bigint").alias(FILE_ID), *ADDRESS_PAYLOAD)
        dumps = part if dumps is None else dumps.unionByName(part)
    manifest = [
        (fid, shard, dt.date(2025, 1, day), dt.datetime(2025, 1, 1) + dt.timedelta(hours=h), f"f{fid}", None) for fid, shard, day, h, _ in FILES
    ]
    files = spark.createDataFrame(manifest, "file_id bigint, shard int, dump_day date, received_at timestamp_ntz, file_name string, supersedes bigint")
    return dumps, files


def keys(df):
    return sorted((r["cle_interop"] or "", r["numero"]) for r in df.collect())


def test_a_day_is_the_newest_file_of_each_shard(spark):
    dumps, files = tables(spark)
    assert keys(snapshot(dumps, files, "2025-01-01")) == [("", "n0"), ("a1", "1"), ("b1", "2"), ("b2", "3")]
    status = {r["file_id"]: r["status"] for r in delivery_status(files).collect()}
    assert status == {1: "integrated", 2: "superseded", 3: "integrated", 4: "integrated", 5: "integrated"}


def test_catch_up_over_shards(spark, tmp_path):
    dumps, files = tables(spark)
    store = ChangeStore(spark, str(tmp_path / "store"))
    store.integrate_deliveries(dumps, files)
    day2 = {(r["cle_interop"], r["operation"]) for r in store.events("2025-01-02").collect()}
    assert day2 == {(None, "DELETE"), ("b1", "DELETE")}
    assert keys(store.as_of("2025-01-02")) == [("a1", "1"), ("b2", "3")]
    daily = ChangeStore(spark, str(tmp_path / "daily"))
    for day in ("2025-01-01", "2025-01-02"):
        daily.integrate(snapshot(dumps, files, day).drop("hash_value"), day)
    assert sorted(map(repr, daily.log().collect())) == sorted(map(repr, store.log().collect()))


def test_a_correction_without_changes_empties_its_day(spark, tmp_path):
    both = [address("k1", "01001", "1"), address("k2", "01001", "2")]
    deliveries = [(1, 1, 6, both), (2, 2, 30, both[:1]), (3, 2, 33, both)]  # file 3 brings k2 back
    store = ChangeStore(spark, str(tmp_path / "store"))
    for known in (2, 3):
        dumps, manifest = None, []
        for fid, day, hour, rows in deliveries[:known]:
            part = frame(spark, rows).select(F.lit(fid).cast("bigint").alias(FILE_ID), *ADDRESS_PAYLOAD)
            dumps = part if dumps is None else dumps.unionByName(part)
            manifest.append((fid, 0, dt.date(2025, 1, day), dt.datetime(2025, 1, 1) + dt.timedelta(hours=hour), f"f{fid}", None))
        schema = "file_id bigint, shard int, dump_day date, received_at timestamp_ntz, file_name string, supersedes bigint"
        store.integrate_deliveries(dumps, spark.createDataFrame(manifest, schema))
    assert store.events("2025-01-02").count() == 0
    assert keys(store.as_of("2025-01-02")) == [("k1", "1"), ("k2", "2")]
