"""Approximate jobs against exact answers computed by brute force in DuckDB."""

from __future__ import annotations

import os

import pytest

from compare import duck
from table_folders import data_root
from snapdelta.plans import estimates
from snapdelta.plans.sql_text import LAST_DAY, PAYLOAD, snapshot

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_keys_per_day_within_five_percent(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    exact = dict(
        duck(tables_dir)
        .execute(f"SELECT dump_day, count(DISTINCT cle_interop) FROM ({snapshot('TRUE')}) GROUP BY dump_day")
        .fetchall()
    )
    got = {r[0]: r[1] for r in estimates.distinct_keys_per_day(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_communes_by_department_within_five_percent(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    exact = dict(
        duck(tables_dir)
        .execute("SELECT substring(commune_insee, 1, 2), count(DISTINCT commune_insee) FROM address_dumps GROUP BY 1")
        .fetchall()
    )
    got = {r[0]: r[1] for r in estimates.distinct_communes_by_department(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for dep, n in exact.items():
        assert abs(got[dep] - n) <= 0.05 * n
    if None in exact:
        assert got[None] == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_large_communes_and_their_shares(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    con = duck(tables_dir)
    total = con.execute("SELECT count(*) FROM address_dumps").fetchall()[0][0]
    exact = {c: n / total for c, n in con.execute("SELECT commune_insee, count(*) FROM address_dumps GROUP BY 1").fetchall()}
    got = {r[0]: r[1] for r in estimates.large_communes(spark, tables_dir).collect()}
    for code, share in exact.items():
        if share >= 0.01:
            assert code in got and abs(got[code] - share) <= 0.1 * share
        if share < 0.005:
            assert code not in got
    assert max(exact.values()) > 0.05 and max(exact, key=exact.get) in got


@pytest.mark.parametrize("folder", FOLDERS)
def test_commune_size_quantiles_within_one_percent_of_rank(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    rows = (
        duck(tables_dir)
        .execute(
            f"SELECT substring(commune_insee, 1, 2) AS d, count(*) AS n FROM (SELECT {PAYLOAD} FROM ({snapshot(LAST_DAY)})) "
            "GROUP BY commune_insee, d"
        )
        .fetchall()
    )
    per_dep: dict = {}
    for d, n in rows:
        per_dep.setdefault(d, []).append(n)
    got = {r[0]: (r[1], r[2]) for r in estimates.commune_size_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(per_dep)
    for d, counts in per_dep.items():
        counts.sort()
        for value, q in zip(got[d], (0.5, 0.9)):
            lo = sum(1 for c in counts if c < value) / len(counts)
            hi = sum(1 for c in counts if c <= value) / len(counts)
            assert lo - 0.01 <= q <= hi + 0.01 + 1 / len(counts)
