"""A key holding a third of all rows: results stay exact and adaptive execution splits the join."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from layercake.operators.keys import distinct_first_load_rows, first_load_rows

from .compare import rows_equal

SKEW_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skew_conf(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_key_is_split_and_exact(spark, skew_conf):
    # made-up rows: id -1 holds a third of them, spread over three loads
    n = 30_000
    rows = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id")).alias("id"),
        F.date_add(F.lit(dt.date(2025, 10, 1)), (F.col("id") % 9 / 3).cast("int")).alias("load_date"),
        (F.col("id") * 7 % 1000).alias("v"),
    )
    kept = first_load_rows(rows, ["id"])
    got = [tuple(r) for r in kept.collect()]
    first = {}
    for r in rows.collect():
        first[r.id] = min(first.get(r.id, r.load_date), r.load_date)
    want = [tuple(r) for r in rows.collect() if r.load_date == first[r.id]]
    assert rows_equal(got, want) is None
    assert sum(1 for r in got if r[0] == -1) == n // 9 + (1 if n % 9 else 0)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan, plan
    assert "SortMergeJoin" not in plan  # whole rows are not sorted

    # the deduplicated rows, as silver reads them, split the same join
    different = distinct_first_load_rows(rows, ["id"], ["id", "v"])
    assert sorted(tuple(r) for r in different.collect()) == sorted({(r[0], r[2]) for r in want})
    assert "skew=true" in different._jdf.queryExecution().executedPlan().toString()
