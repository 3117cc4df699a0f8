"""Physical plans: no Python in the hot path, no nested-loop joins, pruned and pushed-down scans."""

from __future__ import annotations

import tempfile

from layercake.operators.graph import bipartite_components
from layercake.operators.keys import ROW_DIGEST, new_rows, with_row_digest
from layercake.plans import audits, history, layers, reports
from layercake.sources.landing import VEHICLES, Landing
from layercake.sources.tables import TableStore

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_stay_in_the_jvm(spark, small):
    for fn in (
        layers.gold_vehicles_emissions,
        layers.silver_emissions_query,
        reports.co2_percentiles,
        reports.make_year_rollup,
        reports.best_in_class,
        audits.rejected_vehicle_changes,
        audits.duplicate_deliveries,
        history.daily_gold_history,
    ):
        plan = _plan(fn(spark, small))
        assert not any(f in plan for f in FORBIDDEN), (fn.__name__, plan)


def test_known_keys_are_read_key_only(spark, small):
    landing = Landing(spark, small)
    store = TableStore(spark, tempfile.mkdtemp(prefix="plan-"))
    cols = landing.columns(VEHICLES)
    store.create("bronze", landing.extracts(VEHICLES).select(*cols))
    plan = _plan(new_rows(landing.extracts(VEHICLES).select(*cols), store.read("bronze"), ["id"]))
    assert "ReadSchema: struct<id:bigint>" in plan


def test_group_key_filter_reaches_the_scan(spark, small):
    plan = _plan(reports.class_year_co2(spark, small))
    assert "PushedFilters: [IsNotNull(co2), Not(EqualTo(co2,-1)), IsNotNull(VClass), IsNotNull(year)" in plan or (
        "IsNotNull(VClass)" in plan and "IsNotNull(year)" in plan
    )


def test_measures_scan_prunes_columns(spark, small):
    plan = _plan(reports.approx_frequent_ids(spark, small))
    assert "ReadSchema: struct<id:bigint>" in plan


def test_manifest_broadcast_only_within_its_checked_size(spark, small, monkeypatch):
    from layercake.sources import landing as landing_module

    plan = _plan(Landing(spark, small).rows_with_load("vehicles"))
    assert "BroadcastHashJoin" in plan
    monkeypatch.setattr(landing_module, "BROADCAST_LIMIT_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(Landing(spark, small).rows_with_load("vehicles"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan


def test_gold_history_reads_the_extracts_once(spark, small):
    for landing in (Landing(spark, small), Landing(spark, small, by_extract_date=True)):
        assert "vehicle_extracts" not in _plan(history.gold_history(landing))


def test_digest_tells_distinct_rows_apart(spark):
    rows = spark.createDataFrame(
        [(1, "a", None, 0.0), (1, "a", None, -0.0), (1, None, "a", 0.0), (1, "a", "", 0.0), (1, "a", None, None), (None, "a", None, 0.0)],
        "id long, x string, y string, z double",
    )
    assert with_row_digest(rows, rows.columns).select(*ROW_DIGEST).distinct().count() == rows.distinct().count() == 5


def test_comparison_with_current_values_shuffles_no_whole_rows(spark, small):
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    try:
        plan = _plan(audits.gold_against_current(spark, small))
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert not [line for line in plan.splitlines() if "Aggregate(" in line and "trans_dscr" in line]


def test_comparison_with_current_values_reads_the_extracts_once(spark, small):
    assert "vehicle_extracts" not in _plan(audits.gold_against_current(spark, small))


def test_rejected_changes_shuffle_no_whole_rows(spark, small):
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    try:
        plan = _plan(audits.rejected_vehicle_changes(spark, small))
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert "Exchange" in plan
    assert not [line for line in plan.splitlines() if ("Join" in line or "Exchange" in line) and "trans_dscr" in line]


def test_components_compute_their_edges_once(spark):
    path = tempfile.mkdtemp(prefix="edges-") + "/edges"
    spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c")], "id long, family string").write.parquet(path)
    groups = bipartite_components(spark.read.parquet(path), "id", "family")
    assert "FileScan" not in _plan(groups)
    assert sorted(tuple(r) for r in groups.collect()) == [(1, 1), (2, 1), (3, 1), (4, 4)]
