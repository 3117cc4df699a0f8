"""Gold as it stood after each daily load, without recomputing gold once per day.

Bronze only grows, and all rows of an id arrive in the id's first load, so a silver vehicle row
is present from its load day on, and an id's per-vehicle score means are final from the day its
emission rows arrive. Each silver row therefore adds fixed amounts to its make/year group from a
known day. The history is the running sum of those amounts over the load days, per group: the
work grows with the data plus (groups x days), not with data x days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.functions.casts import skip_nan
from layercake.operators.keys import ROW_DIGEST, distinct_first_load_rows, with_row_digest
from layercake.plans.layers import GROUP_KEYS, clean_emissions
from layercake.session import fresh_path
from layercake.sources.landing import EMISSIONS, LOAD_DATE, SCORE_COLUMNS, VEHICLE_MEASURES, VEHICLES, Landing
from layercake.sources.tables import TableStore

MEASURES = VEHICLE_MEASURES + SCORE_COLUMNS


def _amounts(day: Column, measures: list[str]) -> Column:
    """What a row adds to its group on a day: sum and count of the given measures, 0 for the others."""
    out = []
    for c in MEASURES:
        v = skip_nan(c) if c in measures else F.lit(None).cast("double")
        out += [F.coalesce(v.cast("double"), F.lit(0.0)).alias(f"s_{c}"), F.when(v.isNotNull(), 1).otherwise(0).alias(f"n_{c}")]
    return F.struct(day.alias("day"), *out)


def daily_gold_history(spark: SparkSession, folder: str) -> DataFrame:
    """gold_vehicles_emissions as of each load date, kept as one stored snapshot per load date."""
    store = TableStore(spark, fresh_path(spark, "gold-history"))
    # a day's snapshot has one row per make and year, so one task per day writes it
    snapshots = gold_history(Landing(spark, folder)).repartition("load_date")
    store.replace("gold_history", snapshots, partition_by=("load_date",))
    return store.read("gold_history")


def gold_history_by_extract_date(spark: SparkSession, folder: str) -> DataFrame:
    """gold_vehicles_emissions as of each extract date: files count from the day they were cut, however late they land."""
    store = TableStore(spark, fresh_path(spark, "gold-by-extract-date"))
    snapshots = gold_history(Landing(spark, folder, by_extract_date=True)).withColumnRenamed("load_date", "extract_date")
    store.replace("gold_history", snapshots.repartition("extract_date"), partition_by=("extract_date",))
    return store.read("gold_history")


def gold_history(landing: Landing) -> DataFrame:
    """gold_vehicles_emissions as of each load date of either dataset, one row per (date, make, year)."""
    spark = landing.spark
    # all copies of a row share its id and so its load, the day the row first appears in silver; of a
    # vehicle row only the columns that gold needs are shuffled, with a digest of the whole row
    vehicle = ["id", *GROUP_KEYS, *VEHICLE_MEASURES, LOAD_DATE]
    rows = with_row_digest(landing.rows_with_load(VEHICLES), landing.columns(VEHICLES))
    silver_v = distinct_first_load_rows(rows, ["id"], [*vehicle, *ROW_DIGEST]).select(*vehicle).dropna(subset=GROUP_KEYS)
    silver_e = clean_emissions(distinct_first_load_rows(landing.rows_with_load(EMISSIONS), ["id"], [*landing.columns(EMISSIONS), LOAD_DATE]))
    means = silver_e.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.min(LOAD_DATE).alias("scored_since"), *[F.avg(skip_nan(c)).alias(c) for c in SCORE_COLUMNS]
    )

    # a row without scores adds nothing in its second part
    parts = F.array(_amounts(F.col(LOAD_DATE), VEHICLE_MEASURES), _amounts(F.greatest(LOAD_DATE, "scored_since"), SCORE_COLUMNS))
    added = silver_v.join(means, "id", "left").select(*GROUP_KEYS, F.explode(parts).alias("part")).select(*GROUP_KEYS, "part.*")
    path = fresh_path(spark, "gold-amounts")
    added.groupBy(*GROUP_KEYS, "day").agg(*[F.sum(f"{p}_{c}").alias(f"{p}_{c}") for c in MEASURES for p in ("s", "n")]).write.parquet(path)
    deltas = spark.read.parquet(path)

    # one row per group and load day from the group's first day on; load days are one per
    # calendar day, so this list stays short however large the data grows
    days = landing.load_dates()
    starts = deltas.groupBy("make", "year").agg(F.min("day").alias("start"))
    grid = starts.select(
        "make", "year", F.explode(F.array(*[F.lit(d) for d in days])).alias("day"), "start"
    ).filter(F.col("day") >= F.col("start"))
    running = Window.partitionBy("make", "year").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(deltas, ["make", "year", "day"], "left")
    totals = filled.select(
        "make", "year", "day",
        *[F.sum(F.coalesce(f"{p}_{c}", F.lit(0))).over(running).alias(f"{p}_{c}") for c in MEASURES for p in ("s", "n")],
    )
    return totals.select(
        F.col("day").alias("load_date"), "make", "year",
        *[F.when(F.col(f"n_{c}") > 0, F.col(f"s_{c}") / F.col(f"n_{c}")).alias(c) for c in MEASURES],
    )
