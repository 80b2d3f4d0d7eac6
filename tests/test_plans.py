"""Physical plans keep the shapes the jobs rely on at scale."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rows import address, frame
from snapdelta.functions.columns import ADDRESS_PAYLOAD
from snapdelta.operators import replay as rp
from snapdelta.operators import rewriting, series
from snapdelta.operators.dedup import with_key
from snapdelta.plans import dump_diffs, log_history, reports
from snapdelta.plans.store import ChangeStore


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_diff_has_one_join_and_partial_top1_before_each_shuffle(spark, sf_small):
    plan = plan_of(dump_diffs.address_changes(spark, sf_small))
    assert plan.count("SortMergeJoin") == 1
    assert plan.count("partial_min(struct(") == 2
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_day_read_pushes_the_file_filter_into_the_scan(spark, sf_small):
    plan = plan_of(dump_diffs.address_changes(spark, sf_small))
    assert "EqualTo(file_id" in plan or "In(file_id" in plan


def test_full_outer_join_reuses_the_dedup_partitioning(spark, sf_small):
    df = dump_diffs.address_changes(spark, sf_small)
    ex = df._jdf.queryExecution().executedPlan()
    text = ex.toString()
    # one exchange per side for the dedup (plus the tiny manifest window), none added for the join
    assert text.count("Exchange hashpartitioning(__snapdelta_key") == 2


def test_replay_prunes_day_partitions(spark, tmp_path):
    store = ChangeStore(spark, str(tmp_path / "s"))
    for i, d in enumerate(["2025-01-01", "2025-01-02", "2025-01-03"]):
        store.integrate(frame(spark, [address("k1", "01001", str(i))]), d)
    plan = plan_of(rp.events_until(store.log(), "2025-01-02"))
    assert "PartitionFilters: [isnotnull(day" in plan and "2025-01-02" in plan


def test_a_day_is_never_gathered_in_one_task(spark):
    day = dt.date(2025, 1, 1)
    rows = frame(spark, [address("k1", "01001", "1")]).withColumns({"hash_value": F.lit("h"), "operation": F.lit("INSERT")})
    states = with_key(rows, ["cle_interop"]).withColumn("dump_day", F.lit(day) + F.length("numero"))
    calendar = spark.createDataFrame([(day, None, None)], "dump_day date, previous_day date, next_day date")
    log = rows.withColumn("day", F.lit(day) + F.length("numero"))
    thinned = rewriting.thinned_states(log, {day: day}, ["cle_interop"], ADDRESS_PAYLOAD)
    for df, column in ((series.series_changes(states, calendar, [], attach=[]), "dump_day"), (thinned, "day")):
        assert f"Exchange hashpartitioning({column}#" not in plan_of(df)


def test_report_aggregates_before_shuffling(spark, sf_small):
    plan = plan_of(reports.department_stats(spark, sf_small))
    assert plan.count("HashAggregate") >= 4


def test_log_jobs_read_only_needed_columns(spark, sf_small):
    df = log_history.operation_breakdown(spark, sf_small)
    plan = plan_of(df)
    assert "ReadSchema: struct<operation:string,day:date>" in plan


@pytest.mark.parametrize("job", [dump_diffs.change_counts, dump_diffs.inserted_addresses])
def test_no_python_in_hot_paths(spark, sf_small, job):
    plan = plan_of(job(spark, sf_small))
    assert "Python" not in plan


def test_keys_only_side_reads_only_the_key(spark, sf_small):
    plan = plan_of(dump_diffs.inserted_addresses(spark, sf_small))
    assert "ReadSchema: struct<file_id:bigint,cle_interop:string>" in plan


def test_counts_shuffle_only_keys_and_fingerprints(spark, sf_small):
    shuffled = [line for line in plan_of(dump_diffs.change_counts(spark, sf_small)).splitlines() if "partial_min(struct(" in line]
    assert len(shuffled) == 2 and not any("voie_nom" in line.split("partial_min(")[1] for line in shuffled)
