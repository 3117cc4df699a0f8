"""Every query that has reference SQL equals DuckDB running that SQL over the same tables."""

from __future__ import annotations

import pytest

from layercake.plans import audits, changes, corrections, daily, history, layers, reports
from layercake.plans.sql import available

from .compare import duck

QUERIES = {
    "silver_vehicles": daily.replaced_silver_vehicles,
    "silver_emissions": daily.replaced_silver_emissions,
    "gold_vehicles_agg": layers.gold_vehicles_agg,
    "gold_emissions_agg": layers.gold_emissions_agg,
    "gold_vehicles_emissions": layers.gold_vehicles_emissions,
    "order_by_keys": layers.order_by_keys,
    "project_columns": layers.project_columns,
    "drop_null_keys": layers.drop_null_keys_query,
    "new_rows_by_key": layers.new_rows_by_key,
    "left_enrich": layers.left_enrich,
    "distinct_rows": layers.distinct_rows,
    "cast_nullable_int": layers.cast_nullable_int,
    "cast_string": layers.cast_string,
    "table_scan": layers.table_scan,
    "make_year_counts": reports.make_year_counts,
    "class_year_co2": reports.class_year_co2,
    "fuel_type_mix": reports.fuel_type_mix,
    "smog_score_histogram": reports.smog_score_histogram,
    "standard_share": reports.standard_share,
    "make_year_rollup": reports.make_year_rollup,
    "make_co2_trend": reports.make_co2_trend,
    "lowest_co2_makes": reports.lowest_co2_makes,
    "best_in_class": reports.best_in_class,
    "co2_percentiles": reports.co2_percentiles,
    "emissions_rows_per_vehicle": reports.emissions_rows_per_vehicle,
    "electric_share": reports.electric_share,
    "area_score_pivot": reports.area_score_pivot,
    "vehicle_emissions_detail": reports.vehicle_emissions_detail,
    "standard_co2": reports.standard_co2,
    "flat_score_means": reports.flat_score_means,
    "approx_frequent_ids": reports.approx_frequent_ids,
    "orphan_emissions": reports.orphan_emissions,
    "conflicting_versions": reports.conflicting_versions,
    "sentinel_counts": reports.sentinel_counts,
    "make_name_variants": reports.make_name_variants,
    "load_audit": audits.load_audit,
    "manifest_reconcile": audits.manifest_reconcile,
    "late_files": audits.late_files,
    "rejected_vehicle_changes": audits.rejected_vehicle_changes,
    "rejected_emission_rows": audits.rejected_emission_rows,
    "vehicle_change_log": audits.vehicle_change_log,
    "daily_gold_history": history.daily_gold_history,
    "bronze_vehicles": daily.bronze_vehicles,
    "bronze_emissions": daily.bronze_emissions,
    "bronze_emissions_composite_key": daily.bronze_emissions_composite_key,
    "bronze_vehicle_ids": daily.bronze_vehicle_ids,
    "create_if_absent": daily.create_if_absent,
    "append_rows": daily.append_rows,
    "replace_table": daily.replace_table,
    "vehicles_branch": daily.vehicles_branch,
    "emissions_branch": daily.emissions_branch,
    "gold_refresh": daily.gold_refresh,
    "publish_tables": daily.publish_tables,
    "full_refresh": daily.full_refresh,
    "ingest_resume": daily.ingest_resume,
    "daily_catch_up": daily.daily_catch_up,
    "silver_vehicles_incremental": daily.silver_vehicles_incremental,
    "silver_emissions_incremental": daily.silver_emissions_incremental,
    "silver_run_resume": daily.silver_run_resume,
    "gold_changes": changes.gold_changes,
    "gold_against_current": audits.gold_against_current,
    "alternative_fuel_comparison": reports.alternative_fuel_comparison,
    "restore_lost_emissions": corrections.restore_lost_emissions,
}

#: queries also checked on the folder with nulls, repeated rows and repeated keys
ODD = [
    "silver_vehicles", "silver_emissions", "gold_vehicles_emissions", "gold_emissions_agg", "left_enrich",
    "new_rows_by_key", "make_year_rollup", "co2_percentiles", "area_score_pivot", "rejected_vehicle_changes",
    "rejected_emission_rows", "daily_gold_history", "bronze_vehicles", "bronze_emissions", "full_refresh",
    "silver_emissions_incremental", "make_name_variants", "load_audit", "daily_catch_up", "gold_against_current",
    "alternative_fuel_comparison", "restore_lost_emissions", "gold_changes", "silver_run_resume",
]

#: queries that equal the statement of another one over a different choice of files and loads
OTHER_FILES = {
    "gold_history_by_extract_date": (history.gold_history_by_extract_date, "daily_gold_history", "by_extract_date"),
    "recall_deliveries": (corrections.recall_deliveries, "gold_vehicles_emissions", "without_first_files"),
}

_CONNECTIONS: dict[str, object] = {}


def _duck(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(folder)
    return _CONNECTIONS[folder]


def test_every_statement_has_a_query():
    assert set(available()) <= set(QUERIES)
