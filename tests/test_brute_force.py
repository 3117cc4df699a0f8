"""Queries without reference SQL, checked against plain-Python versions or held-out accuracy."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from layercake.functions.casts import text_date
from layercake.plans import audits, families, reports
from layercake.plans.layers import silver_emissions, silver_vehicles
from layercake.plans.reports import valid_co2
from layercake.sources.landing import Landing


def test_approx_percentiles_within_rank_error(spark, medium):
    v = silver_vehicles(Landing(spark, medium)).filter(valid_co2() & F.col("year").isNotNull())
    values = defaultdict(list)
    for r in v.select("year", "co2").collect():
        values[r.year].append(r.co2)
    got = {r.year: r for r in reports.approx_co2_percentiles(spark, medium).collect()}
    assert got.keys() == values.keys()
    for year, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[year].n == n
        for col, pct in (("p50", 50), ("p90", 90)):
            target = math.ceil(pct * n / 100)
            est = getattr(got[year], col)
            ranks = [i + 1 for i, x in enumerate(vals) if x == est]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (year, col)


def test_approx_distinct_models(spark, medium):
    v = silver_vehicles(Landing(spark, medium)).dropna(subset=["make", "model"])
    exact = Counter()
    for r in v.select("make", "model").distinct().collect():
        exact[r.make] += 1
    got = {r.make: r.models for r in reports.approx_distinct_models(spark, medium).collect()}
    assert got.keys() == exact.keys()
    for make, n in exact.items():
        assert got[make] == n if n < 100 else abs(got[make] - n) <= 0.05 * n


def test_duplicate_deliveries_match_multiset_comparison(spark, medium):
    con = duckdb.connect()
    files = con.execute(f"SELECT file_id, dataset, arrived_at FROM '{medium}/extract_files.parquet'").fetchall()
    content = {}
    for table in ("vehicle_extracts", "emission_extracts"):
        for row in con.execute(f"SELECT * FROM '{medium}/{table}.parquet'").fetchall():
            content.setdefault(row[0], Counter())[row[1:]] += 1
    groups = defaultdict(list)
    for fid, ds, at in files:
        if fid in content:
            groups[(ds, frozenset(content[fid].items()))].append((at, fid))
    want = set()
    for (ds, _), members in groups.items():
        members.sort()
        want |= {(fid, ds, members[0][1]) for _, fid in members[1:]}
    got = {tuple(r) for r in audits.duplicate_deliveries(spark, medium).collect()}
    assert got == want and want


def test_latest_versions_are_newest(spark, medium):
    landing = Landing(spark, medium)
    rows = landing.rows_with_load("vehicles", extra=("arrived_at",)).filter(F.col("id").isNotNull())
    keyed = rows.select("id", "modifiedOn", text_date("modifiedOn").alias("d"), "arrived_at", "file_id").collect()
    best = {}
    for r in keyed:
        k = (r.d, r.arrived_at, r.file_id)
        if r.id not in best or k > best[r.id][0]:
            best[r.id] = (k, {r.modifiedOn})
        elif k == best[r.id][0]:
            best[r.id][1].add(r.modifiedOn)
    got = {r.id: r.modifiedOn for r in audits.latest_vehicle_versions(spark, medium).collect()}
    assert got.keys() == best.keys()
    assert all(got[i] in best[i][1] for i in got)


def test_null_profile(spark, medium):
    con = duckdb.connect()
    got = {(r.table_name, r.column_name): (r.rows, r.nulls) for r in reports.null_profile(spark, medium).collect()}
    for table in ("vehicle_extracts", "emission_extracts"):
        cols = [c[0] for c in con.execute(f"DESCRIBE SELECT * FROM '{medium}/{table}.parquet'").fetchall()]
        n = con.execute(f"SELECT count(*) FROM '{medium}/{table}.parquet'").fetchone()[0]
        for c in cols:
            nulls = con.execute(f'SELECT count(*) FROM \'{medium}/{table}.parquet\' WHERE "{c}" IS NULL').fetchone()[0]
            assert got[(table, c)] == (n, nulls)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_engine_family_groups_union_find(spark, request, which):
    small = request.getfixturevalue(which)
    e = silver_emissions(Landing(spark, small)).filter(F.col("id").isNotNull() & F.col("efid").isNotNull())
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    ids = set()
    for r in e.select("id", "efid").distinct().collect():
        ids.add(r.id)
        a, b = find(("i", r.id)), find(("f", r.efid))
        if a != b:
            parent[a] = b
    members = defaultdict(set)
    for i in ids:
        members[find(("i", i))].add(i)
    want = {i: (min(m), len(m)) for m in members.values() for i in m}
    got = {r.id: (r.group_id, r.group_size) for r in families.engine_family_groups(spark, small).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    from layercake.operators.graph import bipartite_components

    # made-up chain: id i shares family i with id i+1, so one component 600 hops long,
    # plus a separate pair and a lone id
    n = 300
    rows = [(i, f"f{i}") for i in range(n)] + [(i + 1, f"f{i}") for i in range(n)] + [(1000, "x"), (1001, "x"), (2000, "y")]
    edges = spark.createDataFrame(rows, "id bigint, efid string")
    got = {r.id: r.group_id for r in bipartite_components(edges, "id", "efid").collect()}
    assert got == {**{i: 0 for i in range(n + 1)}, 1000: 1000, 1001: 1000, 2000: 2000}


def test_stale_version_never_replaces_a_newer_one(spark):
    import tempfile

    from layercake.plans.audits import upsert_latest
    from layercake.sources.tables import TableStore

    # made-up versions of vehicle 1: the later delivery carries an older modification date
    schema = "id bigint, co2 bigint, modifiedOn string, arrived_at timestamp, file_id bigint"
    import datetime as dt

    newer = (1, 300, "Tue Oct 07 00:00:00 EDT 2025", dt.datetime(2025, 10, 8), 1)
    stale = (1, 999, "Mon Oct 06 00:00:00 EDT 2025", dt.datetime(2025, 10, 9), 2)
    same_day_later_file = (2, 5, "Tue Oct 07 00:00:00 EDT 2025", dt.datetime(2025, 10, 9), 4)
    same_day = (2, 6, "Tue Oct 07 00:00:00 EDT 2025", dt.datetime(2025, 10, 9), 3)
    store = TableStore(spark, tempfile.mkdtemp(prefix="latest-"))
    cols = ["id", "co2", "modifiedOn"]
    upsert_latest(store, "t", spark.createDataFrame([newer, same_day], schema), cols)
    upsert_latest(store, "t", spark.createDataFrame([stale, same_day_later_file], schema), cols)
    got = {r.id: r.co2 for r in store.read("t").collect()}
    assert got == {1: 300, 2: 5}
