"""Streaming ingestion ends where the batch load ends, however files are split into batches."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from layercake.operators.keys import first_load_rows
from layercake.plans.daily import VEHICLE_TABLES, apply_loads, runs_of_loads
from layercake.sources.landing import LOAD_DATE, VEHICLES, Landing
from layercake.sources.tables import TableStore
from layercake.streaming import ingest

from . import fixtures
from .compare import rows_equal


def _land_each_file(spark, landing: Landing, target: str) -> None:
    """One append per file, in arrival order (made-up delivery of the fixture files)."""
    files = landing.files(VEHICLES).orderBy("arrived_at", "file_id").collect()
    for f in files:
        landing.extracts(VEHICLES).filter(F.col("file_id") == f.file_id).coalesce(1).write.mode("append").parquet(target)


def _batch_bronze(landing: Landing):
    cols = landing.columns(VEHICLES)
    return [tuple(r) for r in first_load_rows(landing.rows_with_load(VEHICLES), ["id"]).select(*cols).collect()]


def test_stream_equals_batch_with_one_file_per_trigger(spark, small):
    landing = Landing(spark, small)
    base = tempfile.mkdtemp(prefix="stream-")
    _land_each_file(spark, landing, f"{base}/landing")
    store = TableStore(spark, f"{base}/tables")
    schema = landing.extracts(VEHICLES).schema
    ingest.ingest_arrivals(spark, f"{base}/landing", schema, lambda: Landing(spark, landing.folder).files(VEHICLES), store,
                           VEHICLE_TABLES.bronze, f"{base}/checkpoint", max_files_per_trigger=1)
    got = [tuple(r) for r in store.read(VEHICLE_TABLES.bronze).collect()]
    assert rows_equal(got, _batch_bronze(landing)) is None
    # a restart over the same landing folder processes nothing again
    ingest.ingest_arrivals(spark, f"{base}/landing", schema, lambda: Landing(spark, landing.folder).files(VEHICLES), store,
                           VEHICLE_TABLES.bronze, f"{base}/checkpoint")
    assert store.read(VEHICLE_TABLES.bronze).count() == len(got)


def test_stream_silver_on_the_fixture(spark):
    folder = fixtures.write_landing(spark, tempfile.mkdtemp() + "/landing")
    landing = Landing(spark, folder)
    base = tempfile.mkdtemp(prefix="stream-silver-")
    _land_each_file(spark, landing, f"{base}/landing")
    store = TableStore(spark, f"{base}/tables")
    ingest.stream_silver(spark, f"{base}/landing", landing.extracts(VEHICLES).schema, lambda: Landing(spark, landing.folder).files(VEHICLES),
                         store, VEHICLE_TABLES, f"{base}/checkpoint", max_files_per_trigger=1)
    assert store.read(VEHICLE_TABLES.bronze).count() == 12
    assert store.read(VEHICLE_TABLES.silver).count() == 10
    assert set(store.meta(VEHICLE_TABLES.bronze)["loads_done"]) == {
        d.isoformat() for d in landing.files(VEHICLES).select(LOAD_DATE).distinct().toPandas()[LOAD_DATE]
    }


def test_a_stop_between_bronze_and_silver_and_a_file_landed_again(spark, monkeypatch):
    """Made-up fault: the first silver merge fails once, then a file is delivered a second time."""
    folder = fixtures.write_landing(spark, tempfile.mkdtemp() + "/landing")
    landing = Landing(spark, folder)
    base = tempfile.mkdtemp(prefix="stream-stop-")
    _land_each_file(spark, landing, f"{base}/landing")
    store, merge, calls = TableStore(spark, f"{base}/tables"), ingest.merge_silver, []

    def failing_once(*args):
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("stopped")
        return merge(*args)

    def run():
        ingest.stream_silver(spark, f"{base}/landing", landing.extracts(VEHICLES).schema, lambda: Landing(spark, folder).files(VEHICLES),
                             store, VEHICLE_TABLES, f"{base}/checkpoint", max_files_per_trigger=1)

    monkeypatch.setattr(ingest, "merge_silver", failing_once)
    with pytest.raises(Exception, match="stopped"):
        run()
    run()
    first = landing.files(VEHICLES).orderBy("arrived_at", "file_id").first()
    landing.extracts(VEHICLES).filter(F.col("file_id") == first.file_id).coalesce(1).write.mode("append").parquet(f"{base}/landing")
    run()
    assert store.read(VEHICLE_TABLES.bronze).count() == 12
    assert store.read(VEHICLE_TABLES.silver).count() == 10


@pytest.mark.parametrize("files_at_once", [1, None])
def test_a_file_landed_in_parts_keeps_all_rows_and_its_repeat_adds_none(spark, files_at_once):
    """Made-up delivery: every extract file lands as three parquet files, and then all of it again."""
    landing = Landing(spark, fixtures.write_landing(spark, tempfile.mkdtemp() + "/landing"))
    base = tempfile.mkdtemp(prefix="stream-parts-")
    store = TableStore(spark, f"{base}/tables")
    rows = landing.extracts(VEHICLES)
    for _ in range(2):
        for day in landing.load_dates(VEHICLES):
            of_day = landing.rows_with_load(VEHICLES).filter(F.col(LOAD_DATE) == F.lit(day)).select(*rows.columns)
            of_day.repartition(3).write.mode("append").parquet(f"{base}/landing")
        ingest.ingest_arrivals(spark, f"{base}/landing", rows.schema, lambda: Landing(spark, landing.folder).files(VEHICLES), store,
                               VEHICLE_TABLES.bronze, f"{base}/checkpoint", max_files_per_trigger=files_at_once)
        got = [tuple(r) for r in store.read(VEHICLE_TABLES.bronze).collect()]
        assert rows_equal(got, _batch_bronze(landing)) is None


def test_a_table_stored_by_several_writes_is_one_delivery(spark, monkeypatch):
    """Made-up storage: every write holds a third of each extract file, in a folder with a space in its name."""
    landing = Landing(spark, fixtures.write_landing(spark, tempfile.mkdtemp() + "/landing"))
    base = tempfile.mkdtemp(prefix="stream table-")
    rows = landing.extracts(VEHICLES)
    for n in range(3):
        rows.filter(F.pmod(F.hash(*rows.columns), F.lit(3)) == n).write.mode("append").parquet(f"{base}/rows.parquet")
    carried, apply_batch = [], ingest.apply_batch

    def noting_columns(landed, *args, **kwargs):
        carried.append([c for c in landed.columns if c in rows.columns])
        return apply_batch(landed, *args, **kwargs)

    monkeypatch.setattr(ingest, "apply_batch", noting_columns)
    store = TableStore(spark, f"{base}/tables")
    ingest.ingest_arrivals(spark, f"{base}/rows.{{parquet}}", rows.schema, lambda: Landing(spark, landing.folder).files(VEHICLES), store,
                           VEHICLE_TABLES.bronze, f"{base}/checkpoint", one_delivery=True)
    assert rows_equal([tuple(r) for r in store.read(VEHICLE_TABLES.bronze).collect()], _batch_bronze(landing)) is None
    assert carried == [["file_id"]]


def test_what_tells_a_delivery(spark):
    write = "0a1b2c3d-0000-4000-8000-00000000000f"
    names = [f"part-00000-{write}-c000.snappy.parquet", f"day=1/part-00001-{write}.c000.parquet", "first/a.parquet", "first/b.parquet", "a.parquet"]
    paths = spark.createDataFrame([(f"file:///data/landing/{n}",) for n in names], "path string")
    for source in ("/data/landing", "file:///data/landing/", "file:/data/landing"):
        got = [r[0] for r in paths.select(ingest.delivery_of(F.col("path"), source)).collect()]
        assert got == [write, write, "first", "first", "file:///data/landing/a.parquet"]


def test_a_backlog_of_days_is_one_version_and_late_days_count(spark):
    """Made-up ids over three days; the middle day lands last."""
    landing = Landing(spark, fixtures.write_landing(spark, tempfile.mkdtemp() + "/landing"))
    base = tempfile.mkdtemp(prefix="stream-backlog-")
    landing.extracts(VEHICLES).write.parquet(f"{base}/landing")
    store = TableStore(spark, f"{base}/tables")
    ingest.stream_silver(spark, f"{base}/landing", landing.extracts(VEHICLES).schema, lambda: Landing(spark, landing.folder).files(VEHICLES),
                         store, VEHICLE_TABLES, f"{base}/checkpoint")
    got = [tuple(r) for r in store.read(VEHICLE_TABLES.bronze).collect()]
    assert rows_equal(got, _batch_bronze(landing)) is None
    assert store.current(VEHICLE_TABLES.bronze)[0] == 0 and store.current(VEHICLE_TABLES.silver)[0] == 0

    days = [dt.date(2025, 10, d) for d in (1, 2, 3)]
    rows = spark.createDataFrame([(1, days[0]), (1, days[1]), (2, days[1]), (2, days[2]), (3, days[2])], "id long, load_date date")
    for part in ([days[0], days[2]], [days[1]]):
        for run in runs_of_loads(store, "late", part):
            apply_loads(store, "late", rows.filter(F.col(LOAD_DATE).isin(run)), ["id"], run)
    assert sorted(r.id for r in store.read("late").collect()) == [1, 2, 2, 3]
    assert runs_of_loads(store, "late", days) == [[d] for d in days]
