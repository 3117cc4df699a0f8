"""The two-load golden fixture end to end, through the incremental jobs and the one-pass builders."""

from __future__ import annotations

import tempfile

import pytest

from layercake.plans import daily, layers
from layercake.sources.landing import EMISSIONS, VEHICLES, Landing
from layercake.sources.tables import TableStore

from . import fixtures


@pytest.fixture(scope="module")
def golden(spark):
    return fixtures.write_landing(spark, tempfile.mkdtemp(prefix="golden-") + "/landing")


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9)


def test_counts_per_load_and_rerun(spark, golden):
    landing = Landing(spark, golden)
    store = TableStore(spark, tempfile.mkdtemp(prefix="golden-store-"))
    expected = [(9, 8, 9, 8), (12, 10, 11, 10), (12, 10, 11, 10)]
    for step, (bv, sv, be, se) in enumerate(expected):
        limit = 1 if step == 0 else None
        daily.ingest(landing, VEHICLES, store, "bronze_vehicles", max_loads=limit)
        daily.ingest(landing, EMISSIONS, store, "bronze_emissions", max_loads=limit)
        daily.rebuild_silver(store, daily.VEHICLE_TABLES, emissions=False)
        daily.rebuild_silver(store, daily.EMISSION_TABLES, emissions=True)
        got = tuple(store.read(t).count() for t in ("bronze_vehicles", "silver_vehicles", "bronze_emissions", "silver_emissions"))
        assert got == (bv, sv, be, se), step


def test_gold_tables(spark, golden):
    store = TableStore(spark, tempfile.mkdtemp(prefix="golden-gold-"))
    result = daily.refresh(Landing(spark, golden), store)
    assert result.gold == {"gold_vehicles_agg": 4, "gold_emissions_agg": 7, "gold_vehicles_emissions": 4}
    means = {r.id: (r.score, r.scoreAlt, r.smartwayScore) for r in store.read("gold_emissions_agg", "gold").collect()}
    assert means.keys() == fixtures.GOLD_EMISSIONS.keys()
    for k, v in fixtures.GOLD_EMISSIONS.items():
        assert all(_close(a, b) for a, b in zip(means[k], v)), k
    combined = {(r.make, r.year): tuple(r)[2:] for r in store.read("gold_vehicles_emissions", "gold").collect()}
    assert combined.keys() == fixtures.GOLD_COMBINED.keys()
    for k, v in fixtures.GOLD_COMBINED.items():
        assert all(_close(a, b) for a, b in zip(combined[k], v)), k
    agg = {(r.make, r.year): (r.co2, r.barrels08) for r in store.read("gold_vehicles_agg", "gold").collect()}
    assert agg == {k: v[:2] for k, v in combined.items()}


def test_one_pass_builders_agree(spark, golden):
    gold = {(r.make, r.year): tuple(r)[2:] for r in layers.gold_vehicles_emissions(spark, golden).collect()}
    assert gold.keys() == fixtures.GOLD_COMBINED.keys()
    for k, v in fixtures.GOLD_COMBINED.items():
        assert all(_close(a, b) for a, b in zip(gold[k], v)), k
    silver = layers.silver_emissions(Landing(spark, golden)).collect()
    e2 = [r for r in silver if r.efid == "E2"]
    assert len(e2) == 1 and e2[0].standard == "None" and e2[0].stdText == "None"
    quoted = [r for r in silver if r.stdText == 'ULEV "II", late']
    assert len(quoted) == 1 and quoted[0].score == 4
