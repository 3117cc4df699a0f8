"""Failures leave the previous tables readable; appends align by name; a stopped ingest resumes."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from layercake.operators.align import SchemaMismatch
from layercake.plans import daily
from layercake.session import work_root
from layercake.sources.landing import EMISSIONS, VEHICLES, Landing
from layercake.sources.tables import ConcurrentCommit, TableStore

from . import fixtures
from .compare import rows_equal


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-"))


def test_fractional_score_keeps_previous_silver(spark):
    landing = Landing(spark, fixtures.write_landing(spark, tempfile.mkdtemp() + "/ok"))
    store = _store(spark)
    daily.run_branch(landing, EMISSIONS, store, daily.EMISSION_TABLES)
    before = sorted(store.read("silver_emissions").collect())
    # a made-up row with a fractional score
    bad = store.read("bronze_emissions").limit(1).withColumn("score", F.lit(7.5))
    store.append("bronze_emissions", bad)
    with pytest.raises(Exception, match="whole number"):
        daily.rebuild_silver(store, daily.EMISSION_TABLES, emissions=True)
    assert sorted(store.read("silver_emissions").collect()) == before


def test_failed_publish_keeps_all_previous_gold(spark):
    landing = Landing(spark, fixtures.write_landing(spark, tempfile.mkdtemp() + "/ok"))
    store = _store(spark)
    daily.refresh(landing, store)
    before = {t: sorted(store.read(t, "gold").collect()) for t in ("gold_vehicles_agg", "gold_emissions_agg", "gold_vehicles_emissions")}
    good = store.read("gold_vehicles_agg", "gold")
    failing = store.read("gold_emissions_agg", "gold").withColumn("score", F.raise_error(F.lit("injected failure")).cast("double"))
    with pytest.raises(Exception, match="injected failure"):
        store.replace_group("gold", {"gold_vehicles_agg": good, "gold_emissions_agg": failing, "gold_vehicles_emissions": good})
    after = {t: sorted(store.read(t, "gold").collect()) for t in before}
    assert after == before


def test_failed_branch_does_not_publish_gold(spark):
    folder = fixtures.write_landing(spark, tempfile.mkdtemp() + "/ok")
    # a made-up emissions file with a fractional score makes the emissions branch fail
    rows = [r if r[1] != "E4" else (*r[:4], 7.5, *r[5:]) for r in fixtures.EMISSIONS]
    bad_folder = fixtures.write_landing(spark, tempfile.mkdtemp() + "/bad", emissions=rows)
    store = _store(spark)
    result = daily.refresh(Landing(spark, bad_folder), store)
    assert isinstance(result.emissions, BaseException)
    assert not isinstance(result.vehicles, BaseException)
    assert store.read("silver_vehicles").count() == 10
    assert result.gold is None and store.current("gold") is None
    assert folder


def test_append_aligns_by_name(spark):
    store = _store(spark)
    base = spark.createDataFrame([(1, "a", 2.5)], "id bigint, make string, barrels08 double")
    store.create("t", base)
    store.append("t", spark.createDataFrame([(2.5, 2)], "barrels08 double, id bigint"))
    rows = sorted(store.read("t").collect())
    assert [tuple(r) for r in rows] == [(1, "a", 2.5), (2, None, 2.5)]
    with pytest.raises(SchemaMismatch):
        store.append("t", spark.createDataFrame([(3, "x")], "id bigint, notes string"))
    assert store.append("t", spark.createDataFrame([], "id bigint, notes string")) == 0
    with pytest.raises(Exception, match="whole number"):
        store.append("t", spark.createDataFrame([(7.5,)], "id double"))
    assert store.read("t").count() == 2


def test_empty_delta_writes_nothing(spark):
    landing = Landing(spark, fixtures.write_landing(spark, tempfile.mkdtemp() + "/ok"))
    store = _store(spark)
    first = daily.ingest(landing, VEHICLES, store, "bronze_vehicles", one_job_backlog=False)
    again = daily.ingest(landing, VEHICLES, store, "bronze_vehicles")
    assert list(first.appended.values()) == [9, 3] and again.appended == {}
    parts = store.current("bronze_vehicles")[1]["tables"]["bronze_vehicles"]["parts"]
    assert len(parts) == 2


def test_interrupted_ingest_resumes_to_the_same_bronze(spark, medium, monkeypatch):
    landing = Landing(spark, medium)
    clean = _store(spark)
    daily.ingest(landing, VEHICLES, clean, "bronze_vehicles")
    want = [tuple(r) for r in clean.read("bronze_vehicles").collect()]

    store = _store(spark)
    real = TableStore._write_part
    calls = {"n": 0}

    def crash_on_third(self, group, table, df):
        calls["n"] += 1
        if calls["n"] == 3:
            # write part of the load, then stop as if the executor was lost before the commit
            real(self, group, table, df.limit(5))
            raise RuntimeError("stopped mid-load")
        return real(self, group, table, df)

    monkeypatch.setattr(TableStore, "_write_part", crash_on_third)
    with pytest.raises(RuntimeError, match="stopped mid-load"):
        daily.ingest(landing, VEHICLES, store, "bronze_vehicles", one_job_backlog=False)
    monkeypatch.setattr(TableStore, "_write_part", real)
    done = store.meta("bronze_vehicles")["loads_done"]
    assert len(done) == 2
    daily.ingest(landing, VEHICLES, store, "bronze_vehicles", max_loads=1)
    daily.ingest(landing, VEHICLES, store, "bronze_vehicles")
    got = [tuple(r) for r in store.read("bronze_vehicles").collect()]
    assert rows_equal(got, want) is None


def test_backlog_in_one_job_equals_load_by_load(spark, medium):
    landing = Landing(spark, medium)
    one, many = _store(spark), _store(spark)
    a = daily.ingest(landing, EMISSIONS, one, "bronze_emissions")
    b = daily.ingest(landing, EMISSIONS, many, "bronze_emissions", one_job_backlog=False)
    assert a.appended == b.appended
    got = [tuple(r) for r in one.read("bronze_emissions").collect()]
    want = [tuple(r) for r in many.read("bronze_emissions").collect()]
    assert rows_equal(got, want) is None
    assert daily.ingest(landing, EMISSIONS, one, "bronze_emissions").appended == {}


def test_stop_between_writing_and_publishing_the_log(spark, monkeypatch):
    store = _store(spark)
    store.replace("t", spark.range(3))

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(TableStore, "_publish", stopped)
        with pytest.raises(KeyboardInterrupt):
            store.replace("t", spark.range(5))
    assert store.read("t").count() == 3
    store.replace("t", spark.range(7))
    assert store.read("t").count() == 7


def test_a_version_is_published_once(spark):
    store = _store(spark)
    store.replace("t", spark.range(3))
    version, entry = store.current("t")
    with pytest.raises(ConcurrentCommit):
        store._write_log("t", version, entry)
    assert store.read("t").count() == 3


def test_work_folder_is_the_callers(spark):
    if not spark.conf.get("spark.checkpoint.dir", None):
        before = spark.sparkContext.getCheckpointDir()
        assert work_root(spark) == before == spark.sparkContext.getCheckpointDir()
