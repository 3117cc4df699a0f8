"""Corrections run twice or stopped half-way, and silver kept up by runs that stop at any step."""

from __future__ import annotations

import tempfile

import pytest

from layercake.operators.keys import new_rows, stored_keys
from layercake.plans import corrections, daily
from layercake.sources.landing import EMISSIONS, VEHICLES, Landing
from layercake.sources.tables import TableStore

from . import fixtures
from .compare import rows_equal

TABLES = ("bronze_vehicles", "bronze_emissions", "silver_vehicles", "silver_emissions")


@pytest.fixture(scope="module")
def folder(spark):
    return fixtures.write_landing(spark, tempfile.mkdtemp() + "/landing")


@pytest.fixture
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="corrections-"))


def _content(store):
    gold = {t: [tuple(r) for r in store.read(t, "gold").collect()] for t in ("gold_vehicles_agg", "gold_emissions_agg", "gold_vehicles_emissions")}
    return {t: [tuple(r) for r in store.read(t).collect()] for t in TABLES} | gold


def _versions(store):
    return [store.current(t)[0] for t in (*TABLES, "gold")]


def test_recall_equals_a_refresh_without_the_files(spark, folder, store, monkeypatch):
    landing, files = Landing(spark, folder), [1, 3]
    daily.refresh(landing, store)
    whole = _content(store)
    # the first try stops before silver emissions change; what it left is readable
    real = TableStore.replace
    monkeypatch.setattr(TableStore, "replace", lambda self, t, *a, **k: 1 / 0 if t == "silver_emissions" else real(self, t, *a, **k))
    with pytest.raises(ZeroDivisionError):
        corrections.recall_files(landing, store, files)
    assert _content(store)["gold_vehicles_emissions"] == whole["gold_vehicles_emissions"]
    monkeypatch.setattr(TableStore, "replace", real)
    corrections.recall_files(landing, store, files)

    other = TableStore(spark, tempfile.mkdtemp(prefix="corrections-"))
    daily.refresh(Landing(spark, folder, recalled=(1, 3)), other)
    got, want = _content(store), _content(other)
    assert all(rows_equal(got[t], want[t]) is None for t in want)
    before = _versions(store)
    corrections.recall_files(landing, store, files)
    assert _versions(store) == before


def test_restoring_again_changes_nothing(spark, folder, store):
    landing = Landing(spark, folder)
    daily.refresh(landing, store)
    assert corrections.restore_lost_rows(landing, store) == 1  # the second load's row of vehicle 1
    assert store.read("silver_emissions").filter("id = 1 and standard = 'Z'").count() == 1
    before = _versions(store)
    assert corrections.restore_lost_rows(landing, store) == 0 and _versions(store) == before


def test_silver_follows_bronze_wherever_a_run_stops(spark, folder, store, monkeypatch):
    landing, names = Landing(spark, folder), daily.EMISSION_TABLES
    real, stops = TableStore.append_by_value, iter([False, True, True, False, False])

    def sometimes(self, *args, **kwargs):
        if next(stops, False):
            raise RuntimeError("stopped")
        return real(self, *args, **kwargs)

    monkeypatch.setattr(TableStore, "append_by_value", sometimes)
    for _ in range(6):  # bronze | silver | bronze or silver of the second load | nothing new
        try:
            daily.keep_up(landing, EMISSIONS, store, names, max_loads=1)
        except RuntimeError:
            continue
    daily.keep_up(landing, VEHICLES, store, daily.VEHICLE_TABLES)
    other = TableStore(spark, tempfile.mkdtemp(prefix="corrections-"))
    daily.refresh(landing, other)
    for table in TABLES:
        assert rows_equal([tuple(r) for r in store.read(table).collect()], [tuple(r) for r in other.read(table).collect()]) is None
    counts = daily.load_counts(store, {VEHICLES: daily.VEHICLE_TABLES, EMISSIONS: names}).collect()
    assert sorted((r.dataset, r.load_date.day, r.bronze_rows, r.silver_rows) for r in counts) == [
        ("emissions", 1, 9, 8), ("emissions", 2, 2, 2), ("vehicles", 1, 9, 8), ("vehicles", 2, 3, 2),
    ]


def test_a_load_reads_only_its_files(spark, folder):
    landing = Landing(spark, folder)
    plan = landing.rows_with_load(VEHICLES, days=landing.load_dates(VEHICLES)[1:])._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(file_id,2), LessThanOrEqual(file_id,2)" in plan


def test_few_recalled_ids_are_sent_to_the_rows(spark):
    ids, few = stored_keys(spark.createDataFrame([(1,), (None,)], "id long"), "ids")
    left = new_rows(spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "id long, make string"), ids, ["id"])
    assert few and [tuple(r) for r in left.collect()] == [(2, "b")]
    plan = new_rows(spark.range(9), ids, ["id"])._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan
