"""A small register through CSV files, the store, time travel, diffs and the report.

Nine made-up lighthouse keepers' houses over four deliveries. The third delivery only
repeats and reorders lines, and no file came for the day before it.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rows import address, write_csv
from snapdelta.functions.columns import ADDRESS_KEY, ADDRESS_PAYLOAD, COMMUNE_CODE
from snapdelta.operators import replay as rp
from snapdelta.operators import report as rep
from snapdelta.operators.diff import counts_of, diff
from snapdelta.plans.store import ChangeStore, LateDayError
from snapdelta.sources.csv_dumps import read_dump_csv

DAYS = ["2024-06-10", "2024-06-11", "2024-06-13", "2024-06-14"]


def deliveries() -> list[list[dict]]:
    first = {
        "ushant": address("ushant", "29001", "1"),
        "sein": address("sein", "29001", "2"),
        "molene": address("molene", "29002", "3"),
        "cancale": address("cancale", "35010", "4"),
        "rothe": address("rothe", "35010", "5"),
        "pinzutu": address("pinzutu", "2A004", "6"),
    }
    second = {k: v for k, v in first.items() if k != "pinzutu"}
    second["ushant"] = address("ushant", "29001", "1", voie_nom="quai du Phare")
    second |= {"belair": address("belair", "97411", "7"), "salines": address("salines", "97412", "8")}
    third = [*reversed(second.values()), second["sein"]]
    fourth = {k: v for k, v in second.items() if k not in ("molene", "cancale")}
    fourth["pinzutu"] = first["pinzutu"]
    fourth["ushant"] = address("ushant", "29001", "1", voie_nom="quai du Phare", position="segment")
    fourth["rothe"] = address("rothe", "35010", "5", lat=None)
    fourth["creach"] = address("creach", "29002", "9")
    return [list(first.values()), list(second.values()), third, list(fourth.values())]


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("history")
    store = ChangeStore(spark, str(base / "store"))
    results, snapshots = [], []
    for day, rows in zip(DAYS, deliveries()):
        path = write_csv(str(base / "in"), day, rows, compress=day.endswith("11"))
        snapshots.append(read_dump_csv(spark, path, ADDRESS_PAYLOAD))
        results.append(store.integrate(snapshots[-1], day))
    return store, results, snapshots


def test_integration_counts(history):
    _, results, _ = history
    assert [(r.insertions, r.deletions, r.updates) for r in results] == [(6, 0, 0), (2, 1, 1), (0, 0, 0), (2, 2, 2)]


def test_replay_equals_each_delivered_day(history):
    store, _, snapshots = history
    for day, snap in zip(DAYS, snapshots):
        assert sorted(map(tuple, store.as_of(day).collect()), key=repr) == sorted(set(map(tuple, snap.collect())), key=repr)


def test_a_day_without_a_file_inherits_the_table(history):
    store, _, _ = history
    assert store.as_of("2024-06-12").count() == 7
    assert store.as_of("2024-06-09").count() == 0


def test_events_up_to_each_day(history):
    store, _, _ = history
    second = {"INSERT": 8, "DELETE": 1, "UPDATE": 1}
    for day, want in zip(DAYS, [{"INSERT": 6}, second, second, {"INSERT": 10, "DELETE": 3, "UPDATE": 3}]):
        assert {r["operation"]: r["count"] for r in rp.operation_breakdown(store.log(), day).collect()} == want


def test_a_returning_key_is_an_insert_and_a_delete_carries_the_old_row(history):
    store, _, _ = history
    gone = store.events(DAYS[1]).where(F.col("operation") == "DELETE").first()
    back = store.events(DAYS[3]).where(F.col("cle_interop") == "pinzutu").first()
    assert (gone["cle_interop"], gone["numero"], gone["hash_value"]) == ("pinzutu", "6", back["hash_value"])
    assert back["operation"] == "INSERT"


@pytest.mark.parametrize("a,b,want", [(0, 1, (2, 1, 1)), (1, 2, (0, 0, 0)), (2, 3, (2, 2, 2)), (0, 3, (3, 2, 2))])
def test_pairwise_diffs(history, a, b, want):
    _, _, snapshots = history
    assert tuple(counts_of(diff(snapshots[a], snapshots[b], ADDRESS_KEY, ADDRESS_PAYLOAD)).first()) == want


def test_report_on_the_last_day(history):
    store, _, _ = history
    counts = rep.code_counts(store.latest(), COMMUNE_CODE)
    row = rep.report(counts, COMMUNE_CODE).first()
    assert (row["addresses"], row["communes"], row["departments"]) == (7, 6, 4)
    top = [(t["departement"], t["addresses"], t["communes"]) for t in row["top_departments"]]
    assert top == [("29", 3, 2), ("97", 2, 2), ("2A", 1, 1), ("35", 1, 1)]
    assert tuple(rep.formatted(rep.summary(rep.group_stats(counts, COMMUNE_CODE))).first()) == (4, "2", "1", "3")


def test_an_earlier_day_is_refused(history):
    store, _, snapshots = history
    with pytest.raises(LateDayError):
        store.integrate(snapshots[0], DAYS[0])
