"""Edge cases of fingerprints, deduplication, the store and the reports, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rows import address, frame, write_csv
from snapdelta.functions.codes import department_overseas
from snapdelta.functions.columns import ADDRESS_KEY, ADDRESS_PAYLOAD, COMMUNE_CODE, HASH
from snapdelta.functions.fingerprint import CONCAT, STRICT, with_fingerprint
from snapdelta.operators import replay as rp
from snapdelta.operators import report as rep
from snapdelta.operators.dedup import deduplicate
from snapdelta.operators.diff import counts_of, diff
from snapdelta.plans.store import ChangeStore, LateDayError, ReservedColumnError, SchemaDriftError
from snapdelta.sources.change_log import logged_days
from snapdelta.sources.csv_dumps import read_dump_csv
from snapdelta.sources.deliveries import delivery_status


def store_at(spark, tmp_path, name="store", **kw) -> ChangeStore:
    return ChangeStore(spark, str(tmp_path / name), **kw)


def ops(store, day) -> dict:
    return {r["operation"]: r["count"] for r in store.events(day).groupBy("operation").count().collect()}


# -- fingerprints -------------------------------------------------------------
def test_value_moving_into_a_neighbouring_null_column(spark):
    a = address("k1", "01001", "1", commune_deleguee_insee="X", commune_deleguee_nom=None)
    b = address("k1", "01001", "1", commune_deleguee_insee=None, commune_deleguee_nom="X")
    old, new = frame(spark, [a]), frame(spark, [b])
    assert tuple(counts_of(diff(old, new, ADDRESS_KEY, ADDRESS_PAYLOAD, STRICT)).first()) == (0, 0, 1)
    assert tuple(counts_of(diff(old, new, ADDRESS_KEY, ADDRESS_PAYLOAD, CONCAT)).first()) == (0, 0, 0)


def test_value_moving_across_the_separator(spark):
    a = address("k1", "01001", "1", suffixe="b||", source="x")
    b = address("k1", "01001", "1", suffixe="b", source="||x")
    fps = with_fingerprint(frame(spark, [a, b]), ADDRESS_PAYLOAD, STRICT).select(HASH).collect()
    assert fps[0][0] != fps[1][0]


def test_column_order_does_not_change_the_fingerprint(spark):
    row = address("k1", "01001", "1")
    df = frame(spark, [row])
    reordered = df.select(*reversed(ADDRESS_PAYLOAD))
    one = with_fingerprint(df, ADDRESS_PAYLOAD).select(HASH).first()[0]
    two = with_fingerprint(reordered, ADDRESS_PAYLOAD).select(HASH).first()[0]
    assert one == two and len(one) == 64


def test_case_spaces_and_unicode_form_count(spark):
    base = address("k1", "01001", "1", commune_nom="Évry")
    variants = [dict(base, commune_nom="évry"), dict(base, commune_nom="Évry "), dict(base, commune_nom="Évry")]
    fps = {r[0] for r in with_fingerprint(frame(spark, [base, *variants]), ADDRESS_PAYLOAD).select(HASH).collect()}
    assert len(fps) == 4


# -- deduplication ------------------------------------------------------------
def test_duplicate_key_survivor_does_not_depend_on_row_order(spark):
    a = address("k1", "01001", "1", x="1.0")
    b = address("k1", "01001", "1", x="2.0")
    first = deduplicate(with_fingerprint(frame(spark, [a, b])), ADDRESS_KEY).collect()
    second = deduplicate(with_fingerprint(frame(spark, [b, a]).repartition(3)), ADDRESS_KEY).collect()
    assert first == second and len(first) == 1
    assert tuple(counts_of(diff(frame(spark, [a, b]), frame(spark, [b, a]), ADDRESS_KEY, ADDRESS_PAYLOAD)).first()) == (0, 0, 0)


def test_null_key_is_one_ordinary_key(spark, tmp_path):
    store = store_at(spark, tmp_path)
    rows = [address(None, "01001", "1"), address("k1", "01001", "2")]
    assert store.integrate(frame(spark, rows), "2025-01-01").insertions == 2
    r = store.integrate(frame(spark, rows), "2025-01-02")
    assert (r.insertions, r.deletions, r.updates) == (0, 0, 0)
    assert store.as_of("2025-01-02").where(F.col("cle_interop").isNull()).count() == 1


# -- reruns and late days ---------------------------------------------------------
def test_rerunning_the_last_day(spark, tmp_path):
    store = store_at(spark, tmp_path)
    day1 = [address("k1", "01001", "1"), address("k2", "01001", "2")]
    day2 = [address("k1", "01001", "10"), address("k3", "01001", "3")]
    corrected = [address("k1", "01001", "11"), address("k2", "01001", "2"), address("k3", "01001", "3")]
    store.integrate(frame(spark, day1), "2025-01-01")
    store.integrate(frame(spark, day2), "2025-01-02")
    before = sorted(map(tuple, store.events("2025-01-02").collect()))
    store.integrate(frame(spark, day2), "2025-01-02")
    assert sorted(map(tuple, store.events("2025-01-02").collect())) == before
    store.integrate(frame(spark, corrected), "2025-01-02")
    assert ops(store, "2025-01-02") == {"INSERT": 1, "UPDATE": 1}
    store.integrate(frame(spark, day1), "2025-01-02")
    assert store.events("2025-01-02").count() == 0
    assert store.days()[-1].isoformat() == "2025-01-02"


def test_earlier_day_and_malformed_date_are_refused_before_writing(spark, tmp_path):
    store = store_at(spark, tmp_path)
    rows = frame(spark, [address("k1", "01001", "1")])
    store.integrate(rows, "2025-01-01")
    store.integrate(rows, "2025-01-03")
    with pytest.raises(LateDayError):
        store.integrate(rows, "2025-01-02")
    with pytest.raises(ValueError):
        store.integrate(rows, "2025-13-45")
    assert [d.isoformat() for d in store.days()] == ["2025-01-01", "2025-01-03"]


def test_schema_changes(spark, tmp_path):
    store = store_at(spark, tmp_path)
    df = frame(spark, [address("k1", "01001", "1")])
    store.integrate(df, "2025-01-01")
    r = store.integrate(df.select(*reversed(df.columns)), "2025-01-02")
    assert (r.insertions, r.deletions, r.updates) == (0, 0, 0)
    with pytest.raises(SchemaDriftError):
        store.integrate(df.withColumn("extra", F.lit("x")), "2025-01-03")
    with pytest.raises(SchemaDriftError):
        store.integrate(df.drop("suffixe"), "2025-01-03")
    assert [d.isoformat() for d in store.days()] == ["2025-01-01", "2025-01-02"]


def test_lost_latest_does_not_change_the_events(spark, tmp_path):
    store = store_at(spark, tmp_path)
    store.integrate(frame(spark, [address("k1", "01001", "1"), address("k2", "01001", "2")]), "2025-01-01")
    fs_latest = store.latest_path
    spark.createDataFrame([], "x string").write.mode("overwrite").parquet(fs_latest)
    r = store.integrate(frame(spark, [address("k1", "01001", "1")]), "2025-01-02")
    assert (r.insertions, r.deletions, r.updates) == (0, 1, 0)
    assert store.latest().count() == 1
    assert store.rebuild_latest().count() == 1


def test_header_only_file_deletes_every_key(spark, tmp_path):
    store = store_at(spark, tmp_path)
    store.integrate(frame(spark, [address("k1", "01001", "1"), address("k2", "01002", "2")]), "2025-01-01")
    path = write_csv(str(tmp_path / "in"), "empty", [])
    r = store.integrate(read_dump_csv(spark, path, ADDRESS_PAYLOAD), "2025-01-02")
    assert (r.insertions, r.deletions, r.updates) == (0, 2, 0)
    assert store.as_of("2025-01-02").count() == 0


def test_reserved_and_unusual_column_names(spark, tmp_path):
    payload = ["cle_interop", "row_num", "a.b"]
    with pytest.raises(ReservedColumnError):
        store_at(spark, tmp_path, payload=["cle_interop", "day"])
    store = store_at(spark, tmp_path, payload=payload)
    df = spark.createDataFrame([("k1", "1", "x")], "cle_interop string, row_num string, `a.b` string")
    store.integrate(df, "2025-01-01")
    changed = spark.createDataFrame([("k1", "1", "y")], "cle_interop string, row_num string, `a.b` string")
    assert store.integrate(changed, "2025-01-02").updates == 1
    assert store.as_of("2025-01-02").columns == payload
    assert store.as_of("2025-01-02").first()[2] == "y"


# -- time travel ------------------------------------------------------------------
def test_dates_before_between_and_after(spark, tmp_path):
    store = store_at(spark, tmp_path)
    store.integrate(frame(spark, [address("k1", "01001", "1")]), "2025-01-02")
    store.integrate(frame(spark, [address("k1", "01001", "2")]), "2025-01-04")
    before = store.as_of("2025-01-01")
    assert before.count() == 0 and before.columns == list(ADDRESS_PAYLOAD)
    assert store.as_of("2025-01-03").first()["numero"] == "1"
    assert store.as_of("2025-02-01").first()["numero"] == "2"
    with pytest.raises(FileNotFoundError):
        ChangeStore(spark, str(tmp_path / "missing")).as_of("2025-01-01")


def test_export_refuses_a_folder_inside_the_store_and_writes_empty_results(spark, tmp_path):
    store = store_at(spark, tmp_path)
    store.integrate(frame(spark, [address("k1", "01001", "1")]), "2025-01-02")
    with pytest.raises(ValueError):
        store.export("2025-01-02", os.path.join(store.root, "export"))
    out = store.export("2024-12-31", str(tmp_path / "export"))
    assert out.count() == 0 and out.columns == list(ADDRESS_PAYLOAD)


def test_untouched_key_survives_compaction_and_every_replay(spark, tmp_path):
    store = store_at(spark, tmp_path)
    days = ["2025-01-01", "2025-01-02", "2025-01-03", "2025-01-04"]
    steady = address("k0", "01001", "7")
    for i, d in enumerate(days):
        store.integrate(frame(spark, [steady, address("k1", "01001", str(i))]), d)
    before = {d: sorted(map(tuple, store.as_of(d).collect())) for d in days[1:]}
    compacted = store.compact("2025-01-02")
    assert compacted.where(F.col("day") < F.lit("2025-01-02").cast("date")).count() == 0
    assert len(logged_days(spark, os.path.join(store.root, "log"))) == len(days)  # the old log stays beside it
    for d in days[1:]:
        assert sorted(map(tuple, store.as_of(d).collect())) == before[d]
        assert store.as_of(d).where(F.col("cle_interop") == "k0").count() == 1


def test_merge_into_latest_equals_the_new_day(spark, tmp_path):
    store = store_at(spark, tmp_path)
    day1 = frame(spark, [address("k1", "01001", "1"), address("k2", "01001", "2")])
    day2 = frame(spark, [address("k1", "01001", "10"), address("k3", "01001", "3")])
    store.integrate(day1, "2025-01-01")
    events = store.changes_for(day2, "2025-01-02")
    store.replace_day(events, "2025-01-02")
    merged = store.merge_into_latest(store.events("2025-01-02"))
    want = with_fingerprint(day2, ADDRESS_PAYLOAD).select(*ADDRESS_PAYLOAD, HASH)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, want.collect()))


def test_stale_stored_hash_needs_rehash(spark):
    row = address("k1", "01001", "1")
    old = with_fingerprint(frame(spark, [row]), ADDRESS_PAYLOAD, CONCAT)
    new = frame(spark, [row])
    assert counts_of(diff(old, new, ADDRESS_KEY, ADDRESS_PAYLOAD)).first()["updates"] == 1
    assert counts_of(diff(old, new, ADDRESS_KEY, ADDRESS_PAYLOAD, rehash=True)).first()["updates"] == 0
    same = with_fingerprint(frame(spark, [row]), ADDRESS_PAYLOAD, STRICT)
    assert counts_of(diff(same, new, ADDRESS_KEY, ADDRESS_PAYLOAD)).first()["updates"] == 0


# -- reports ----------------------------------------------------------------------
def test_null_commune_code_and_overseas_groups(spark):
    rows = [
        address("k1", None, "1"),
        address("k2", "2A004", "1"),
        address("k3", "97101", "1"),
        address("k4", "97411", "1"),
        address("k5", "97411", "2"),
    ]
    df = frame(spark, rows)
    counts = rep.code_counts(df, COMMUNE_CODE)
    stats = {r[0]: (r[1], r[2]) for r in rep.group_stats(counts, COMMUNE_CODE).collect()}
    assert stats == {None: (1, 0), "2A": (1, 1), "97": (3, 2)}
    assert rep.totals(counts, COMMUNE_CODE).first()["communes"] == 4
    overseas = {r[0]: r[1] for r in rep.department_stats(df, COMMUNE_CODE, department_overseas(COMMUNE_CODE)).collect()}
    assert overseas == {None: 1, "2A": 1, "971": 1, "974": 2}


def test_tie_at_rank_ten_keeps_the_lower_code(spark):
    rows = [address(f"k{i}", f"{i:02d}001", "1") for i in range(10, 21)]
    top = rep.top_groups(rep.department_stats(frame(spark, rows), COMMUNE_CODE), 10).collect()
    assert [r["departement"] for r in top] == [f"{i:02d}" for i in range(10, 20)]
    assert [r["rank"] for r in top] == list(range(1, 11))


def test_formatting_rounds_half_to_even_with_separators(spark):
    df = spark.createDataFrame([(2, 2.5, 1234567, 3)], "departments bigint, avg_addresses double, min_addresses bigint, max_addresses bigint")
    assert tuple(rep.formatted(df).first()) == (2, "2", "1,234,567", "3")


# -- delivered files ------------------------------------------------------------------
def test_csv_reading_keeps_text_and_pads_ragged_rows(spark, tmp_path):
    folder = str(tmp_path / "csv")
    cols = ["cle_interop", "uid_adresse", "commune_nom", "suffixe"]
    os.makedirs(folder)
    path = os.path.join(folder, "12.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("uid_adresse;cle_interop;commune_nom;suffixe\n @a:x;k1;Évry;\n @a:y;k2;Évry\n @a:z;k3;Paris;b;extra")
    rows = {r["cle_interop"]: r for r in read_dump_csv(spark, path, cols).collect()}
    assert rows["k1"]["uid_adresse"] == " @a:x" and rows["k1"]["commune_nom"] == "Évry" and rows["k1"]["suffixe"] is None
    assert rows["k2"]["suffixe"] is None and rows["k3"]["suffixe"] == "b"
    plain = write_csv(str(tmp_path / "a"), "1", [address("k1", "01001", "1")])
    packed = write_csv(str(tmp_path / "b"), "1", [address("k1", "01001", "1")], compress=True)
    assert read_dump_csv(spark, plain, ADDRESS_PAYLOAD).collect() == read_dump_csv(spark, packed, ADDRESS_PAYLOAD).collect()


def test_breakdown_is_cumulative_and_sizes_follow_the_log(spark, tmp_path):
    store = store_at(spark, tmp_path)
    store.integrate(frame(spark, [address("k1", "01001", "1"), address("k2", "01001", "2")]), "2025-01-01")
    store.integrate(frame(spark, [address("k2", "01001", "3")]), "2025-01-02")
    series = {(r[0].isoformat(), r[1]): r[2] for r in rp.breakdown_series(store.log()).collect()}
    assert series == {("2025-01-01", "INSERT"): 2, ("2025-01-02", "INSERT"): 2, ("2025-01-02", "DELETE"): 1, ("2025-01-02", "UPDATE"): 1}
    sizes = {r[0].isoformat(): r[1] for r in rp.snapshot_sizes(store.log(), ADDRESS_KEY).collect()}
    assert sizes == {"2025-01-01": 2, "2025-01-02": 1}


def test_lateness_ignores_simultaneous_arrivals(spark):
    from snapdelta.sources.deliveries import delivery_status

    rows = [
        (1, 0, "2025-01-02", "2025-01-02 06:00:00"),
        (2, 1, "2025-01-01", "2025-01-02 06:00:00"),
        (3, 0, "2025-01-01", "2025-01-02 07:00:00"),
        (4, 0, "2025-01-03", "2025-01-03 06:00:00"),
        (5, 0, "2025-01-03", "2025-01-03 09:00:00"),
    ]
    files = spark.createDataFrame(rows, "file_id bigint, shard int, d string, r string").selectExpr(
        "file_id", "shard", "cast(d as date) as dump_day", "cast(r as timestamp_ntz) as received_at"
    )
    status = {r["file_id"]: r["status"] for r in delivery_status(files).collect()}
    assert status == {1: "integrated", 2: "integrated", 3: "rejected_late", 4: "superseded", 5: "integrated"}


def test_a_day_without_any_delivery_is_refused(spark, sf_small):
    from snapdelta.plans.integration import integrate_day

    # no file was delivered for this day in the tables
    with pytest.raises(ValueError):
        integrate_day(spark, sf_small, "2025-03-08")


def test_previous_state_comes_from_latest_only_when_it_is_marked_current(spark, tmp_path):
    store = store_at(spark, tmp_path)
    store.integrate(frame(spark, [address("k1", "01001", "1")]), "2025-01-01")
    store.integrate(frame(spark, [address("k1", "01001", "2")]), "2025-01-02")

    def reads_log(df) -> bool:
        return "operation" in df._jdf.queryExecution().executedPlan().toString()

    assert not reads_log(store.state_before("2025-01-03"))
    assert reads_log(store.state_before("2025-01-02"))
    snapshot_of_day1 = store.as_of("2025-01-01")
    snapshot_of_day1.write.mode("overwrite").parquet(str(tmp_path / "copy"))
    spark.read.parquet(str(tmp_path / "copy")).transform(lambda d: with_fingerprint(d, ADDRESS_PAYLOAD)).write.mode(
        "overwrite"
    ).parquet(store.latest_path)
    assert reads_log(store.state_before("2025-01-03"))
    assert store.state_before("2025-01-03").first()["numero"] == "2"


def test_compaction_broken_off_leaves_the_old_log_in_force(spark, tmp_path, monkeypatch):
    store = store_at(spark, tmp_path)
    steady = address("k0", "01001", "7")
    for n, day in enumerate(["2025-01-01", "2025-01-02", "2025-01-03"]):
        store.integrate(frame(spark, [steady, address("k1", "01001", str(n))]), day)
    before = sorted(map(tuple, store.log().collect()))

    def fail(*args):
        raise OSError("made up for the test")

    for step in ("write_days", "write_text"):
        with monkeypatch.context() as broken:
            broken.setattr(f"snapdelta.sources.change_log.{step}", fail)
            with pytest.raises(OSError):
                store.compact("2025-01-02")
        assert sorted(map(tuple, ChangeStore(spark, store.root).log().collect())) == before
    store.compact("2025-01-02")
    reopened = ChangeStore(spark, store.root)
    assert [d.day for d in reopened.days()] == [2, 3]
    result = reopened.integrate(frame(spark, [steady]), "2025-01-04")
    assert (result.insertions, result.deletions, result.updates) == (0, 1, 0)


def test_files_received_at_one_instant_do_not_supersede_each_other(spark):
    day, at = dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, 6)
    rows = [(1, 0, day, at), (2, 0, day, at + dt.timedelta(hours=1)), (3, 0, day, at + dt.timedelta(hours=1))]
    files = spark.createDataFrame(rows, "file_id bigint, shard int, dump_day date, received_at timestamp_ntz")
    statuses = {r["file_id"]: r["status"] for r in delivery_status(files).collect()}
    assert statuses == {1: "superseded", 2: "integrated", 3: "integrated"}


def test_csv_files_with_different_column_orders_are_read_together(spark, tmp_path):
    folder = str(tmp_path / "mixed orders")
    one, two, three = address("k1", "01001", "1"), address("k2", "01002", "2", suffixe="bis"), address("k3", "2A004", "3")
    write_csv(folder, "11", [one], compress=True)
    write_csv(folder, "12", [two], columns=list(reversed(ADDRESS_PAYLOAD)), compress=True)
    write_csv(folder, "13", [three])
    open(os.path.join(folder, "14.csv"), "w").close()
    rows = read_dump_csv(spark, folder, ADDRESS_PAYLOAD, file_ids=True).orderBy("file_id").collect()
    assert [r.asDict() for r in rows] == [{"file_id": n, **row} for n, row in ((11, one), (12, two), (13, three))]
