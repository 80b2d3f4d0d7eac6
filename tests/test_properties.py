"""Laws over random sequences of small made-up snapshots."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rows import address, frame
from snapdelta.functions.columns import ADDRESS_KEY, ADDRESS_PAYLOAD, DUMP_DAY, FILE_ID, HASH
from snapdelta.functions.fingerprint import with_fingerprint
from snapdelta.operators.dedup import deduplicate
from snapdelta.operators.diff import counts_of, diff
from snapdelta.plans.store import ChangeStore

KEYS = [None, "k1", "k2", "k3", "k4"]
NUMBERS = ["1", "2", "1.0", ""]

row_st = st.builds(lambda k, n, s: address(k, "01001", n, suffixe=s), st.sampled_from(KEYS), st.sampled_from(NUMBERS), st.sampled_from([None, "", "b"]))
snapshot_st = st.lists(row_st, max_size=7)
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def as_set(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@SETTINGS
@given(a=snapshot_st, b=snapshot_st)
def test_diff_laws(spark, a, b):
    old, new = frame(spark, a), frame(spark, b)
    assert diff(old, old, ADDRESS_KEY, ADDRESS_PAYLOAD).count() == 0
    ab = counts_of(diff(old, new, ADDRESS_KEY, ADDRESS_PAYLOAD)).first()
    ba = counts_of(diff(new, old, ADDRESS_KEY, ADDRESS_PAYLOAD)).first()
    assert (ab["insertions"], ab["deletions"], ab["updates"]) == (ba["deletions"], ba["insertions"], ba["updates"])
    n_old = deduplicate(with_fingerprint(old), ADDRESS_KEY).count()
    n_new = deduplicate(with_fingerprint(new), ADDRESS_KEY).count()
    assert n_new == n_old + ab["insertions"] - ab["deletions"]


@SETTINGS
@given(days=st.lists(snapshot_st, min_size=1, max_size=4))
def test_replay_equals_each_day_and_catch_up_equals_daily_runs(spark, tmp_path_factory, days):
    base = tmp_path_factory.mktemp("prop")
    daily = ChangeStore(spark, str(base / "daily"))
    dates = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(len(days))]
    for d, rows in zip(dates, days):
        daily.integrate(frame(spark, rows), d)
    for d, rows in zip(dates, days):
        want = deduplicate(with_fingerprint(frame(spark, rows)), ADDRESS_KEY).select(*ADDRESS_PAYLOAD)
        assert as_set(daily.as_of(d)) == as_set(want)

    dumps = None
    manifest = []
    for i, (d, rows) in enumerate(zip(dates, days)):
        part = frame(spark, rows).select(F.lit(i + 1).cast("bigint").alias(FILE_ID), *ADDRESS_PAYLOAD)
        dumps = part if dumps is None else dumps.unionByName(part)
        manifest.append((i + 1, 0, d, dt.datetime(2025, 1, 1, 6) + dt.timedelta(days=i), f"f{i}.csv", None))
    files = spark.createDataFrame(manifest, "file_id bigint, shard int, dump_day date, received_at timestamp_ntz, file_name string, supersedes bigint")
    batch = ChangeStore(spark, str(base / "batch"))
    batch.integrate_deliveries(dumps, files)
    assert as_set(batch.log()) == as_set(daily.log())
    assert as_set(batch.latest()) == as_set(daily.latest().select(*ADDRESS_PAYLOAD, HASH))
    assert DUMP_DAY not in batch.log().columns
