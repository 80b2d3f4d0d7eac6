"""Changes to the middle of a store's history, and rewrites of its whole log.

All addresses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rows import SCHEMA, address, frame, write_csv
from snapdelta.functions.columns import ADDRESS_KEY, ADDRESS_PAYLOAD, COMMUNE_CODE, HASH
from snapdelta.operators.crosswalk import key_crosswalk
from snapdelta.operators.dated_lookup import rows_on_dates
from snapdelta.operators.rewriting import weekly_days
from snapdelta.plans import log_history
from snapdelta.plans import store as stores
from snapdelta.plans.store import ChangeStore, LateDayError, SchemaDriftError
from snapdelta.sources.csv_dumps import read_dump_csv


def day(n: int) -> dt.date:
    return dt.date(2024, 3, n)


def houses(spark, **numbers):
    """One address per key with its house number."""
    return frame(spark, [address(k, "01001", str(n)) for k, n in numbers.items()])


def table(store: ChangeStore, n: int) -> dict:
    return {r["cle_interop"]: r["numero"] for r in store.as_of(day(n)).collect()}


def events(store: ChangeStore) -> list[tuple]:
    return sorted((r["day"].day, r["cle_interop"], r["operation"], r["numero"], r[HASH]) for r in store.log().collect())


def days_of(store: ChangeStore) -> list[int]:
    return [d.day for d in store.days()]


TABLES = {4: {"a": 1, "b": 2}, 5: {"a": 1, "b": 3, "c": 4}, 6: {"b": 3, "c": 5}, 7: {"b": 3, "c": 5}, 11: {"a": 9, "c": 5}}


def filled(spark, root, days=tuple(TABLES)) -> ChangeStore:
    store = ChangeStore(spark, str(root))
    for n in days:
        store.integrate(houses(spark, **TABLES[n]), day(n))
    return store


def assert_history(store: ChangeStore, days) -> None:
    for n in days:
        assert table(store, n) == {k: str(v) for k, v in TABLES[n].items()}, n


@pytest.mark.parametrize("late", [4, 5, 6])
def test_a_backfilled_day_gives_the_log_of_a_punctual_one(spark, tmp_path, late):
    punctual = filled(spark, tmp_path / "punctual")
    store = filled(spark, tmp_path / "late", [n for n in TABLES if n != late])
    latest = sorted(map(tuple, store.latest().collect()), key=repr)
    for _ in range(2):
        store.backfill(houses(spark, **TABLES[late]), day(late))
        assert events(store) == events(punctual)
    assert sorted(map(tuple, store.latest().collect()), key=repr) == latest


def test_a_backfill_that_broke_off_is_finished_by_the_next_use(spark, tmp_path, monkeypatch):
    punctual = filled(spark, tmp_path / "punctual")
    store = filled(spark, tmp_path / "late", [4, 6, 7, 11])

    def lost(*_):
        raise ConnectionError("executor lost")

    with monkeypatch.context() as m:
        m.setattr(ChangeStore, "_put_into_log", lost)
        with pytest.raises(ConnectionError):
            store.backfill(houses(spark, **TABLES[5]), day(5))
    reopened = ChangeStore(spark, store.root)
    assert days_of(reopened) == list(TABLES)
    assert events(reopened) == events(punctual)


def test_compaction_keeps_later_days_without_changes(spark, tmp_path):
    store = filled(spark, tmp_path / "store", [4, 5, 6, 7])
    store.compact(day(5))
    assert days_of(store) == [5, 6, 7]
    assert_history(store, [5, 6, 7])
    with pytest.raises(LateDayError):
        store.integrate(houses(spark, z=1), day(6))
    store.integrate(houses(spark, **TABLES[11]), day(11))
    assert_history(store, [5, 6, 7, 11])


def test_a_rewrite_that_breaks_off_leaves_the_old_log(spark, tmp_path, monkeypatch):
    store = filled(spark, tmp_path / "store", [4, 5, 6])
    before = events(store)

    def lost(*_):
        raise ConnectionError("executor lost")

    with monkeypatch.context() as m:
        m.setattr(stores.logio, "write_text", lost)
        with pytest.raises(ConnectionError):
            store.compact(day(5))
    reopened = ChangeStore(spark, store.root)
    assert (days_of(reopened), events(reopened)) == ([4, 5, 6], before)


def test_thinning_keeps_the_last_day_of_each_week(spark, tmp_path):
    store = filled(spark, tmp_path / "store")
    for _ in range(2):  # thinning again changes nothing
        store.thin(day(11))
        assert days_of(store) == [7, 11]
        assert_history(store, [7, 11])
    assert [(d, k, o) for d, k, o, *_ in events(store)] == [
        (7, "b", "INSERT"),
        (7, "c", "INSERT"),
        (11, "a", "INSERT"),
        (11, "b", "DELETE"),
    ]


def test_weeks_run_from_monday_to_sunday_over_the_turn_of_the_year():
    days = [dt.date(2024, 12, 29), dt.date(2024, 12, 30), dt.date(2025, 1, 2), dt.date(2025, 1, 6), dt.date(2025, 1, 7)]
    assert list(weekly_days(days, dt.date(2025, 1, 7)).values()) == [days[0], days[2], days[2], days[3], days[4]]


def test_repair_leaves_only_real_changes(spark, tmp_path):
    def event(key, number, operation, n):
        row = address(key, "01001", number)
        return tuple(row[c] for c in ADDRESS_PAYLOAD) + ("stale", operation, day(n))

    damaged = [
        event("a", "1", "INSERT", 4),
        event("a", "1", "INSERT", 4),
        event("a", "1", "UPDATE", 5),  # changes nothing
        event("a", "1", "DELETE", 6),
        event("a", "1", "UPDATE", 6),  # an equal row that isn't a deletion decides
        event("b", "2", "DELETE", 5),  # was never there
        event("b", "3", "UPDATE", 6),  # really an insert
        event("b", "4", "DELETE", 7),  # takes away the row held before
        event(None, "5", "INSERT", 4),
    ]
    store = ChangeStore(spark, str(tmp_path / "store"))
    store.adopt_log(spark.createDataFrame(damaged, f"{SCHEMA}, hash_value string, operation string, day date"))
    for _ in range(2):  # repairing again changes nothing
        store.repair()
        found = sorted(((r["day"].day, r["cle_interop"] or "", r["operation"], r["numero"]) for r in store.log().collect()))
        assert found == [(4, "", "INSERT", "5"), (4, "a", "INSERT", "1"), (6, "b", "INSERT", "3"), (7, "b", "DELETE", "3")]
        assert days_of(store) == [4, 5, 6, 7]


def parts(spark, *sent):
    rows = [(i, 0, day(d), dt.datetime(2024, 3, d, 8, i), p) for i, d, p in sent]
    return spark.createDataFrame(rows, "file_id long, shard int, dump_day date, received_at timestamp_ntz, part string")


def test_unsent_parts_are_carried_forward_and_empty_ones_deleted(spark, tmp_path):
    north, south = address("n", "59001", "1"), address("s", "06001", "1")
    moved = address("n", "06001", "2")  # the key moves to the other part while its old part isn't sent
    lines = [(1, "north", north), (1, "south", south), (2, "south", south), (2, "south", moved)]
    dumps = spark.createDataFrame(
        [(i, p, *(r[c] for c in ADDRESS_PAYLOAD)) for i, p, r in lines], f"file_id long, part string, {SCHEMA}"
    )
    sent = parts(spark, (1, 4, "north"), (1, 4, "south"), (2, 5, "south"), (3, 6, "north"), (4, 7, "south"))
    store = ChangeStore(spark, str(tmp_path / "store"))
    store.integrate_parts(dumps, sent, "part")
    assert days_of(store) == [4, 5, 6, 7]
    assert table(store, 4) == {"n": "1", "s": "1"}
    assert set(table(store, 5)) == {"n", "s"}  # of both rows of n, the smaller fingerprint counts
    assert table(store, 6) == {"n": "2", "s": "1"}
    assert table(store, 7) == {}


def test_a_new_column_updates_only_rows_with_a_value_in_it(spark, tmp_path):
    store = ChangeStore(spark, str(tmp_path / "store"), accept_new_columns=True)
    store.integrate(houses(spark, a=1, b=2), day(4))
    log_file = os.path.join(store.log_root, "day=2024-03-04")
    written = sorted(os.listdir(log_file))
    floor = F.when(F.col("cle_interop") == "a", F.lit("3"))
    result = store.integrate(houses(spark, a=1, b=2).withColumn("floor", floor), day(5))
    assert (result.insertions, result.deletions, result.updates) == (0, 0, 1)
    reopened = ChangeStore(spark, store.root, accept_new_columns=True)
    assert {r["cle_interop"]: r["floor"] for r in reopened.as_of(day(5)).collect()} == {"a": "3", "b": None}
    assert {r["floor"] for r in reopened.as_of(day(4)).collect()} == {None}
    assert sorted(os.listdir(log_file)) == written
    with pytest.raises(SchemaDriftError):
        reopened.integrate(houses(spark, a=1), day(6))
    with pytest.raises(SchemaDriftError):
        ChangeStore(spark, str(tmp_path / "strict")).integrate(houses(spark, a=1).withColumn("floor", floor), day(6))


def test_verification_counts_what_a_lost_day_spoils(spark, tmp_path):
    store = filled(spark, tmp_path / "store")
    files = parts(spark, *[(n, n, "") for n in TABLES]).drop("part")
    dumps = None
    for n, numbers in TABLES.items():
        rows = houses(spark, **numbers).withColumn("file_id", F.lit(n).cast("long"))
        dumps = rows if dumps is None else dumps.unionByName(rows)
    assert [r["complete"] for r in store.verify(dumps, files).orderBy("day").collect()] == [True] * 5
    damaged = ChangeStore(spark, str(tmp_path / "damaged"))
    damaged.adopt_log(store.log().where(F.col("day") != F.lit(day(5))))
    found = [tuple(r)[1:] for r in damaged.verify(dumps, files).orderBy("day").collect()]
    assert found == [(2, 0, 0, 0, True), (3, 1, 0, 1, False), (2, 0, 0, 1, False), (2, 0, 0, 1, False), (2, 0, 0, 0, True)]


def test_records_get_the_row_of_their_own_date(spark, tmp_path):
    log = filled(spark, tmp_path / "store").log()
    asked = [("a", 3), ("a", 4), ("a", 5), ("a", 6), ("a", 30), ("b", 5), ("b", 5), (None, 5), ("b", None), ("x", 5)]
    records = spark.createDataFrame([(k, n and day(n)) for k, n in asked], "cle_interop string, seen date")
    found = rows_on_dates(records, "seen", log, ADDRESS_KEY, ADDRESS_PAYLOAD).collect()
    got = sorted(((r["cle_interop"], r["seen"] and r["seen"].day, r["last_change"] and r["last_change"].day, r["numero"]) for r in found), key=repr)
    want = [
        ("a", 3, None, None),
        ("a", 4, 4, "1"),
        ("a", 5, 4, "1"),
        ("a", 6, None, None),
        ("a", 30, 11, "9"),
        ("b", 5, 5, "3"),
        ("b", 5, 5, "3"),
        (None, 5, None, None),
        ("b", None, None, None),
        ("x", 5, None, None),
    ]
    assert got == sorted(want, key=repr)


def test_renamed_keys_are_found_by_an_identity_that_only_one_new_key_has(spark):
    old = spark.createDataFrame([("k", "1"), ("r", "2"), ("split", "3"), ("none", ""), (None, "2"), ("taken", "1")], "key string, id string")
    new = spark.createDataFrame([("k", "9"), ("r2", "2"), ("s1", "3"), ("s2", "3"), ("n", ""), (None, "2")], "key string, id string")
    found = {r[0]: (r[1], r[2]) for r in key_crosswalk(old, new, "key", F.col("id")).collect()}
    gone = ("gone", None)
    assert found == {"k": ("kept", "k"), "r": ("renamed", "r2"), "split": gone, "none": gone, "taken": gone}


def test_exports_into_the_stores_own_tables_are_refused(spark, sf_small, tmp_path):
    for target in (sf_small, os.path.join(sf_small, "change_log.parquet", "new"), os.path.join(sf_small, "x", ".."), os.path.dirname(sf_small)):
        with pytest.raises(ValueError, match="refusing to export"):
            log_history.export_as_of(spark, sf_small, target=target)
    target = str(tmp_path / "export")
    first = log_history.export_as_of(spark, sf_small, target=target).count()
    assert log_history.export_as_of(spark, sf_small, "2020-01-01", target=target).count() == 0 < first


def test_reading_more_csv_files_starts_no_more_jobs(spark, tmp_path):
    orders = [ADDRESS_PAYLOAD, tuple(reversed(ADDRESS_PAYLOAD))]
    jobs = {}
    for files in (2, 8):
        folder = str(tmp_path / str(files))
        for i in range(files):
            write_csv(folder, str(i), [address(f"k{i}", f"0100{i}", "1")], columns=orders[i % 2], compress=i % 3 == 0)
        spark.sparkContext.setJobGroup(f"headers-{files}", "count the jobs of reading headers")
        dumps = read_dump_csv(spark, folder, ADDRESS_PAYLOAD)
        jobs[files] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"headers-{files}"))
        assert {r["cle_interop"]: r[COMMUNE_CODE] for r in dumps.collect()} == {f"k{i}": f"0100{i}" for i in range(files)}
    assert jobs[2] == jobs[8] > 0
