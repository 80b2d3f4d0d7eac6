"""Streaming jobs on made-up deliveries: same log as the batch job, and restarts resume where they stopped."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from rows import address, frame
from snapdelta.functions.columns import ADDRESS_PAYLOAD, FILE_ID
from snapdelta.plans.store import ChangeStore
from snapdelta.streaming import dump_quality
from snapdelta.streaming.latest_state import CurrentTable

# (file_id, day, received hour offset, rows): file 3 is a corrected redelivery of
# day 2, file 5 arrives after file 6 and is late.
DELIVERIES = [
    (1, 1, 0, [address("k1", "01001", "1"), address("k2", "01001", "2"), address("k2", "01001", "2")]),
    (2, 2, 24, [address("k1", "01001", "1")]),
    (3, 2, 30, [address("k1", "01001", "10"), address("k2", "01001", "2"), address(None, "01001", "5")]),
    (4, 3, 48, [address("k1", "01001", "10"), address("k3", "01001", "3")]),
    (6, 5, 96, [address("k3", "01001", "3"), address("k4", "01001", "4")]),
    (5, 4, 100, [address("k9", "01001", "9")]),
]


def manifest(spark):
    rows = [
        (fid, 0, dt.date(2025, 1, day), dt.datetime(2025, 1, 1, 6) + dt.timedelta(hours=h), f"f{fid}.csv", None)
        for fid, day, h, _ in DELIVERIES
    ]
    return spark.createDataFrame(rows, "file_id bigint, shard int, dump_day date, received_at timestamp_ntz, file_name string, supersedes bigint")


def land(spark, folder, deliveries):
    for fid, _, _, rows in deliveries:
        part = os.path.join(folder + "-parts", str(fid))
        frame(spark, rows).select(F.lit(fid).cast("bigint").alias(FILE_ID), *ADDRESS_PAYLOAD).coalesce(1).write.parquet(part)
        name = [n for n in os.listdir(part) if n.endswith(".parquet")][0]
        os.makedirs(folder, exist_ok=True)
        os.rename(os.path.join(part, name), os.path.join(folder, f"{fid:04d}.parquet"))


def all_rows(spark):
    dumps = None
    for fid, _, _, rows in DELIVERIES:
        part = frame(spark, rows).select(F.lit(fid).cast("bigint").alias(FILE_ID), *ADDRESS_PAYLOAD)
        dumps = part if dumps is None else dumps.unionByName(part)
    return dumps


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_quality_counts(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, landing, DELIVERIES)
    out = str(tmp_path / "out")
    dump_quality.start(spark, landing, all_rows(spark).schema, out, str(tmp_path / "cp")).awaitTermination()
    got = {r["file_id"]: tuple(r)[1:] for r in dump_quality.read_counts(spark, out).collect()}
    assert got[1] == (3, 0, 1, 2)
    assert got[3] == (3, 1, 0, 2)


def test_current_table_from_a_streamed_log(spark, tmp_path):
    store = ChangeStore(spark, str(tmp_path / "store"))
    store.integrate(frame(spark, [address("k1", "01001", "1"), address("k2", "01001", "2")]), "2025-01-01")
    store.integrate(frame(spark, [address("k2", "01001", "3")]), "2025-01-02")
    table = CurrentTable(spark, str(tmp_path / "current"))
    table.start(store.log_root, str(tmp_path / "cp")).awaitTermination()
    assert as_set(table.current()) == as_set(store.as_of("2025-01-02"))
    store.integrate(frame(spark, [address("k4", "01001", "4")]), "2025-01-03")
    table.start(store.log_root, str(tmp_path / "cp")).awaitTermination()
    assert as_set(table.current()) == as_set(store.as_of("2025-01-03"))


def test_rerunning_the_whole_catch_up_leaves_the_same_log(spark, tmp_path):
    files = manifest(spark)
    store = ChangeStore(spark, str(tmp_path / "store"))
    store.integrate_deliveries(all_rows(spark), files)
    first_log, first_latest = as_set(store.log()), as_set(store.latest())
    refused = as_set(store.rejected().select("file_id", "reason"))
    store.integrate_deliveries(all_rows(spark), files)
    assert as_set(store.log()) == first_log
    assert as_set(store.latest()) == first_latest
    assert as_set(store.rejected().select("file_id", "reason")) == refused
    assert [d.day for d in store.days()] == [1, 2, 3, 5]


def test_latest_table_is_written_once_for_several_days_and_after_each_day_of_a_catch_up(spark, tmp_path, monkeypatch):
    written, replace = [], ChangeStore._replace_latest
    monkeypatch.setattr(ChangeStore, "_replace_latest", lambda self, table, day: (written.append(day.day), replace(self, table, day)))
    days = manifest(spark).select(FILE_ID, "dump_day").where("file_id in (1, 3, 4)")
    store = ChangeStore(spark, str(tmp_path / "days"))
    store.integrate_days(all_rows(spark).join(days, FILE_ID), [dt.date(2025, 1, n) for n in (1, 2, 3)])
    assert written == [3]
    assert as_set(store.latest().drop("hash_value")) == as_set(store.as_of("2025-01-03"))
    written.clear()
    ChangeStore(spark, str(tmp_path / "files")).integrate_deliveries(all_rows(spark), manifest(spark))
    assert written == [1, 2, 3, 5]


def test_current_table_survives_a_repeated_micro_batch_and_a_half_written_version(spark, tmp_path):
    store, checkpoint = ChangeStore(spark, str(tmp_path / "store")), str(tmp_path / "cp")
    table = CurrentTable(spark, str(tmp_path / "current"))
    for day, number in (("2025-01-01", "1"), ("2025-01-02", "2")):
        store.integrate(frame(spark, [address("k1", "01001", number), address(f"k{day}", "01001", "5")]), day)
        table.start(store.log_root, checkpoint).awaitTermination()
    expected = as_set(store.as_of("2025-01-02"))
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):  # as if the stream had stopped before noting the batch
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    table.start(store.log_root, checkpoint).awaitTermination()
    assert as_set(table.current()) == expected
    os.makedirs(os.path.join(table.root, f"version={last + 7}"))
    assert as_set(table.current()) == expected
