"""Silver merges and upserts: the append path and the overlap path give the same tables."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from layercake.operators import keys
from layercake.plans import daily
from layercake.sources.landing import LOAD_DATE, VEHICLES, Landing
from layercake.sources.tables import TableStore
from layercake.streaming.ingest import upsert

from .compare import rows_equal

SCHEMA = "id bigint, make string, co2 bigint"


def test_merge_silver_appends_new_ids_and_dedupes_known_ones(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="merge-"))
    names = daily.Names("bronze", "silver")
    # made-up rows: the second delta repeats a silver row of id 1 and a NULL-id row, and adds id 3
    first = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (None, "c", 30)], SCHEMA)
    daily.merge_silver(store, names, first, emissions=False)
    assert daily.merge_silver(store, names, spark.createDataFrame([(4, "d", 40), (4, "d", 40)], SCHEMA), False) == 1
    second = spark.createDataFrame([(1, "a", 10), (1, "a", 11), (None, "c", 30), (3, "e", 50)], SCHEMA)
    assert daily.merge_silver(store, names, second, emissions=False) == 2
    got = [tuple(r) for r in store.read("silver").collect()]
    want = [(1, "a", 10), (2, "b", 20), (None, "c", 30), (4, "d", 40), (1, "a", 11), (3, "e", 50)]
    assert rows_equal(got, want) is None


def test_upsert_appends_or_rewrites(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="upsert-"))
    upsert(store, "m", spark.createDataFrame([(1, 1.0), (2, 2.0)], "id bigint, v double"), "id")
    upsert(store, "m", spark.createDataFrame([(3, 3.0)], "id bigint, v double"), "id")
    assert len(store.current("m")[1]["tables"]["m"]["parts"]) == 2
    upsert(store, "m", spark.createDataFrame([(2, 5.0)], "id bigint, v double"), "id")
    got = sorted(tuple(r) for r in store.read("m").collect())
    assert got == [(1, 1.0), (2, 5.0), (3, 3.0)]


def test_compaction_keeps_rows_and_progress(spark, small):

    landing = Landing(spark, small)
    store = TableStore(spark, tempfile.mkdtemp(prefix="compact-"))
    daily.ingest(landing, VEHICLES, store, "bronze", max_loads=2)
    before = [tuple(r) for r in store.read("bronze").collect()]
    done = store.meta("bronze")["loads_done"]
    store.compact("bronze")
    assert len(store.current("bronze")[1]["tables"]["bronze"]["parts"]) == 1
    assert store.meta("bronze")["loads_done"] == done
    assert rows_equal([tuple(r) for r in store.read("bronze").collect()], before) is None
    daily.ingest(landing, VEHICLES, store, "bronze", one_job_backlog=False)
    reference = TableStore(spark, tempfile.mkdtemp(prefix="compact-ref-"))
    daily.ingest(landing, VEHICLES, reference, "bronze")
    assert rows_equal([tuple(r) for r in store.read("bronze").collect()], [tuple(r) for r in reference.read("bronze").collect()]) is None


def test_a_bounded_run_applies_its_backlog_together(spark, small):
    landing, store = Landing(spark, small), TableStore(spark, tempfile.mkdtemp(prefix="bounded-"))
    report = daily.ingest(landing, VEHICLES, store, "bronze", max_loads=3)
    assert sorted(report.appended) == [d.isoformat() for d in landing.load_dates(VEHICLES)[:3]]
    assert store.current("bronze")[0] == 1  # the first load, then the two others


@pytest.mark.parametrize("sent_keys", [keys.SENT_KEYS, 0])
def test_only_rows_with_a_copy_are_shuffled_whole(spark, monkeypatch, sent_keys):
    monkeypatch.setattr(keys, "SENT_KEYS", sent_keys)
    rows = [(1, "a", 0.0), (1, "a", -0.0), (None, "b", float("nan")), (None, "b", float("nan")), (2, None, None), (3, "a ", 1.0), (3, "a", 1.0)]
    df = spark.createDataFrame(rows, "id bigint, make string, x double")
    got = keys.distinct_rows(df)
    assert rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in df.distinct().collect()]) is None
    assert got.count() == 5
    assert ("LeftAnti" in got._jdf.queryExecution().executedPlan().toString()) == (sent_keys > 0)


def test_loads_of_a_backlog_share_a_part_and_are_read_apart(spark):
    days = [dt.date(2025, 10, d) for d in (1, 2, 3)]
    store = TableStore(spark, tempfile.mkdtemp(prefix="shared-"))
    rows = spark.createDataFrame([(1, days[0]), (2, days[1]), (2, days[1]), (1, days[2]), (3, days[2])], "id long, load_date date")
    daily.apply_loads(store, "t", rows.filter(rows.load_date == days[0]), ["id"], days[:1])
    assert daily.apply_loads(store, "t", rows.filter(rows.load_date > days[0]), ["id"], days[1:]) == {"2025-10-02": 2, "2025-10-03": 1}
    assert len({p["name"] for p in store.current("t")[1]["tables"]["t"]["parts"]}) == 2
    of = lambda *loads, **more: sorted(tuple(r) for r in store.read("t", parts=lambda m: m["load"] in loads, **more).collect())
    assert of("2025-10-02") == [(2,), (2,)] and of("2025-10-01", "2025-10-03") == [(1,), (3,)] and of("2025-10-09") == []
    assert of("2025-10-01", "2025-10-03", load_as=LOAD_DATE) == [(1, days[0]), (3, days[2])]
    assert sorted(r.id for r in store.read("t").collect()) == [1, 2, 2, 3]
