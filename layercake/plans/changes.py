"""Gold kept current: each load date changes only the make-year groups that it touches.

Means cannot be updated, but sums and counts can. The gold group of the store therefore holds them per
make and year beside the three published tables, and a log of the rows that changed on each date. All of
these are published in one step together with the dates applied, so a date counts once however often a
run is repeated. Vehicles of earlier dates are read only to find those whose emission rows came now.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.functions.casts import skip_nan
from layercake.plans.daily import DONE, EMISSION_TABLES, GOLD, VEHICLE_TABLES, keep_up
from layercake.plans.layers import GROUP_KEYS
from layercake.session import fresh_path
from layercake.sources.landing import EMISSIONS, LOAD_DATE, SCORE_COLUMNS, VEHICLE_MEASURES, VEHICLES, Landing
from layercake.sources.tables import TableStore

MEASURES = VEHICLE_MEASURES + SCORE_COLUMNS
TOTALS = [f"{kind}_{m}" for m in MEASURES for kind in ("sum", "n")]


def _loads(store: TableStore, table: str, days: Sequence[date]) -> DataFrame:
    """Rows that these loads added to a table, with their load date."""
    loads = [day.isoformat() for day in days]
    return store.read(table, parts=lambda m: m.get("load") in loads, load_as=LOAD_DATE)


def _totals(measures: Sequence[str]) -> list[Column]:
    """Sum and count of the given measures of a row; those of the others are 0."""
    out = []
    for m in MEASURES:
        value = skip_nan(m) if m in measures else F.lit(None).cast("double")
        out += [F.coalesce(value, F.lit(0.0)).alias(f"sum_{m}"), value.isNotNull().cast("long").alias(f"n_{m}")]
    return out


def _means(measures: Sequence[str]) -> list[Column]:
    return [F.when(F.col(f"n_{m}") > 0, F.col(f"sum_{m}") / F.col(f"n_{m}")).alias(m) for m in measures]


def apply_dates(store: TableStore, days: Sequence[date]) -> None:
    """Bring gold up to these load dates, of which silver holds all rows already; dates applied before are skipped.

    Dates must come in ascending order. Several dates at once give the same tables and log as one by one.
    """
    done = store.meta(GOLD).get(DONE, [])
    days = [d for d in days if d.isoformat() not in done]
    if not days:
        return
    spark, vehicle = store.spark, ["id", *GROUP_KEYS, *VEHICLE_MEASURES]
    new = _loads(store, VEHICLE_TABLES.silver, days).select(*vehicle, LOAD_DATE).dropna(subset=GROUP_KEYS)
    old = store.read(VEHICLE_TABLES.silver, parts=lambda m: m["load"] < days[0].isoformat()).select(*vehicle).dropna(subset=GROUP_KEYS)
    # all emission rows of a vehicle come in one load, so its means are final
    rated = _loads(store, EMISSION_TABLES.silver, days).filter(F.col("id").isNotNull())
    path = fresh_path(spark, "new-means")
    rated.groupBy("id").agg(F.min(LOAD_DATE).alias("rated"), *[F.avg(skip_nan(c)).alias(c) for c in SCORE_COLUMNS]).write.parquet(path)
    rated = spark.read.parquet(path)
    means = rated.drop("rated")
    if done:
        means = store.read("gold_emissions_agg", GOLD).unionByName(means)

    known = means.join(rated.select("id", "rated"), "id", "left")
    touched = [
        new.select(*GROUP_KEYS, LOAD_DATE, *_totals(VEHICLE_MEASURES)),
        new.join(known, "id").select(*GROUP_KEYS, F.greatest(LOAD_DATE, "rated").alias(LOAD_DATE), *_totals(SCORE_COLUMNS)),
        old.join(rated, "id").select(*GROUP_KEYS, F.col("rated").alias(LOAD_DATE), *_totals(SCORE_COLUMNS)),
    ]
    added = reduce(DataFrame.unionByName, touched).groupBy(*GROUP_KEYS, LOAD_DATE).agg(*[F.sum(c).alias(c) for c in TOTALS])
    added = added.withColumn("new", F.lit(True))
    if done:  # what the groups held before stands in front of their first change
        before = store.read("gold_sums", GOLD).withColumns({LOAD_DATE: F.lit(None).cast("date"), "new": F.lit(False)})
        added = added.unionByName(before)
    so_far = Window.partitionBy(*GROUP_KEYS).orderBy(F.asc_nulls_first(LOAD_DATE))
    first = F.row_number().over(so_far) == 1
    running = added.select(*GROUP_KEYS, LOAD_DATE, "new", first.alias("is_new"), *[F.sum(c).over(so_far).alias(c) for c in TOTALS])
    path = fresh_path(spark, "running-sums")
    running.write.parquet(path)
    running = spark.read.parquet(path)

    log = running.filter("new").select(LOAD_DATE, *GROUP_KEYS, *_means(MEASURES), "is_new")
    last = F.max_by(F.struct(*TOTALS), F.coalesce(LOAD_DATE, F.lit("0001-01-01").cast("date"))).alias("last")
    sums = running.groupBy(*GROUP_KEYS).agg(last).select(*GROUP_KEYS, "last.*")
    frames = {
        "gold_vehicles_agg": sums.select(*GROUP_KEYS, *_means(VEHICLE_MEASURES)),
        "gold_emissions_agg": means,
        "gold_vehicles_emissions": sums.select(*GROUP_KEYS, *_means(MEASURES)),
        "gold_sums": sums,
        "gold_changes": store.read("gold_changes", GOLD).unionByName(log) if done else log,
    }
    store.replace_group(GOLD, frames, meta={DONE: sorted([*done, *[d.isoformat() for d in days]])})


def gold_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The make-year rows of gold that each load date touched: the first date alone, then the others as a backlog."""
    landing, store = Landing(spark, folder), TableStore(spark, fresh_path(spark, "gold-changes"))
    keep_up(landing, VEHICLES, store, VEHICLE_TABLES)
    keep_up(landing, EMISSIONS, store, EMISSION_TABLES)
    days = landing.load_dates()
    apply_dates(store, days[:1])
    apply_dates(store, days)
    return store.read("gold_changes", GOLD)
