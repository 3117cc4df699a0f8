"""Reports over the silver tables: counts, shares, rollups, trends, rankings and percentiles.

Each report is a function of the silver tables (``<name>_from_silver``), so it runs as well over
stored silver tables as over silver rebuilt from a landing folder (``<name>(spark, folder)``).
All of them are grouped aggregates or small windows over already aggregated rows. Windows only
ever run over one row per group (per make and year, per size class, per distinct value), never
over raw rows, so a make holding a tenth of all vehicles does not make one task hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.functions.casts import skip_nan
from layercake.operators.quantiles import approx_percentiles, exact_percentiles
from layercake.plans.layers import silver_emissions, silver_vehicles
from layercake.sources.landing import EMISSIONS, VEHICLES, Landing

#: CO2 value the provider uses for "not available"
CO2_NOT_AVAILABLE = -1
#: sales areas reported as columns of the area pivot
SALES_AREAS = [1, 3, 7, 9]


def valid_co2(c: str = "co2") -> Column:
    """co2 that is present and not the -1 'not available' marker."""
    return F.col(c).isNotNull() & (F.col(c) != CO2_NOT_AVAILABLE)


def _silver(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    landing = Landing(spark, folder)
    return silver_vehicles(landing), silver_emissions(landing)


def make_year_counts_from_silver(vehicles: DataFrame) -> DataFrame:
    """Distinct vehicle ids and silver rows per make and model year."""
    v = vehicles.dropna(subset=["make", "year"])
    return v.groupBy("make", "year").agg(
        F.countDistinct("id").alias("vehicles"), F.count(F.lit(1)).alias("rows")
    )


def make_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct vehicle ids and silver rows per make and model year, over silver rebuilt from a landing folder."""
    return make_year_counts_from_silver(silver_vehicles(Landing(spark, folder)))


def class_year_co2_from_silver(vehicles: DataFrame) -> DataFrame:
    """Row count, mean, min and max of valid CO2 per size class and model year."""
    v = vehicles.filter(valid_co2() & F.col("VClass").isNotNull() & F.col("year").isNotNull())
    return v.groupBy("VClass", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("co2").alias("mean_co2"),
        F.min("co2").alias("min_co2"),
        F.max("co2").alias("max_co2"),
    )


def class_year_co2(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, mean, min and max of valid CO2 per size class and model year, over silver rebuilt from a landing folder."""
    return class_year_co2_from_silver(silver_vehicles(Landing(spark, folder)))


def fuel_type_mix_from_silver(vehicles: DataFrame) -> DataFrame:
    """Share of a year's vehicle ids per fuel type (an id under two fuel types counts in both)."""
    pairs = vehicles.select("year", "fuelType", "id").dropna().distinct()
    per_type = pairs.groupBy("year", "fuelType").agg(F.count(F.lit(1)).alias("vehicles"))
    per_year = pairs.select("year", "id").distinct().groupBy("year").agg(F.count(F.lit(1)).alias("__all"))
    return per_type.join(per_year, "year").select(
        "year", "fuelType", "vehicles", (F.col("vehicles") / F.col("__all")).alias("share")
    )


def fuel_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of a year's vehicle ids per fuel type (an id under two fuel types counts in both), over silver rebuilt from a landing folder."""
    return fuel_type_mix_from_silver(silver_vehicles(Landing(spark, folder)))


def smog_score_histogram_from_silver(emissions: DataFrame) -> DataFrame:
    """Silver emission rows per sales area and smog score, NULLs kept as their own groups."""
    return emissions.groupBy("salesArea", "score").agg(F.count(F.lit(1)).alias("rows"))


def smog_score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Silver emission rows per sales area and smog score, NULLs kept as their own groups, over silver rebuilt from a landing folder."""
    return smog_score_histogram_from_silver(silver_emissions(Landing(spark, folder)))


def standard_share_from_silver(emissions: DataFrame) -> DataFrame:
    """Vehicles per emission standard and their share of all vehicles with emission rows."""
    e = emissions.filter(F.col("id").isNotNull())
    total = e.select(F.countDistinct("id")).scalar()
    return (
        e.groupBy("standard")
        .agg(F.countDistinct("id").alias("vehicles"))
        .withColumn("share", F.col("vehicles") / total)
    )


def standard_share(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles per emission standard and their share of all vehicles with emission rows, over silver rebuilt from a landing folder."""
    return standard_share_from_silver(silver_emissions(Landing(spark, folder)))


def make_year_rollup_from_silver(vehicles: DataFrame) -> DataFrame:
    """Rows and mean valid CO2 per make and year, per make (year NULL) and overall (both NULL)."""
    v = vehicles.dropna(subset=["make", "year"])
    return v.rollup("make", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.when(valid_co2(), F.col("co2"))).alias("mean_co2"),
    )


def make_year_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and mean valid CO2 per make and year, per make (year NULL) and overall (both NULL), over silver rebuilt from a landing folder."""
    return make_year_rollup_from_silver(silver_vehicles(Landing(spark, folder)))


def _make_year_valid_co2(v: DataFrame) -> DataFrame:
    return (
        v.filter(valid_co2() & F.col("make").isNotNull() & F.col("year").isNotNull())
        .groupBy("make", "year")
        .agg(F.avg("co2").alias("mean_co2"))
    )


def make_co2_trend_from_silver(vehicles: DataFrame) -> DataFrame:
    """Change in a make's mean valid CO2 against its nearest earlier model year with data."""
    means = _make_year_valid_co2(vehicles)
    w = Window.partitionBy("make").orderBy("year")
    return (
        means.withColumn("prev_year", F.lag("year").over(w))
        .withColumn("prev_mean_co2", F.lag("mean_co2").over(w))
        .withColumn("change", F.col("mean_co2") - F.col("prev_mean_co2"))
    )


def make_co2_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Change in a make's mean valid CO2 against its nearest earlier model year with data, over silver rebuilt from a landing folder."""
    return make_co2_trend_from_silver(silver_vehicles(Landing(spark, folder)))


def lowest_co2_makes_from_silver(vehicles: DataFrame) -> DataFrame:
    """The five makes with the lowest mean valid CO2 per model year; ties share a rank."""
    means = _make_year_valid_co2(vehicles)
    ranked = means.withColumn("rank", F.rank().over(Window.partitionBy("year").orderBy("mean_co2")))
    return ranked.filter(F.col("rank") <= 5).select("year", "make", "mean_co2", "rank")


def lowest_co2_makes(spark: SparkSession, folder: str) -> DataFrame:
    """The five makes with the lowest mean valid CO2 per model year; ties share a rank, over silver rebuilt from a landing folder."""
    return lowest_co2_makes_from_silver(silver_vehicles(Landing(spark, folder)))


def best_in_class_from_silver(vehicles: DataFrame) -> DataFrame:
    """Silver rows with the highest combined MPG of their size class and model year, ties kept.

    The maximum is a grouped aggregate joined back on (class, year, value): no window has to
    hold a whole class.
    """
    v = vehicles.dropna(subset=["VClass", "year", "comb08"])
    best = v.groupBy("VClass", "year").agg(F.max("comb08").alias("comb08"))
    return v.join(best, ["VClass", "year", "comb08"], "left_semi").select(
        "VClass", "year", "id", "make", "model", "comb08"
    )


def best_in_class(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows with the highest combined MPG of their size class and model year, over silver rebuilt from a landing folder."""
    return best_in_class_from_silver(silver_vehicles(Landing(spark, folder)))


def co2_percentiles_from_silver(vehicles: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of valid CO2 per model year."""
    v = vehicles.filter(valid_co2() & F.col("year").isNotNull())
    return exact_percentiles(v, ["year"], "co2", {"p50": 50, "p90": 90})


def co2_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and 90th percentile of valid CO2 per model year, over silver rebuilt from a landing folder."""
    return co2_percentiles_from_silver(silver_vehicles(Landing(spark, folder)))


def approx_co2_percentiles_from_silver(vehicles: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of valid CO2 per model year (rank error 1/10000)."""
    v = vehicles.filter(valid_co2() & F.col("year").isNotNull())
    return approx_percentiles(v, ["year"], "co2", {"p50": 50, "p90": 90})


def approx_co2_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of valid CO2 per model year (rank error 1/10000), over silver rebuilt from a landing folder."""
    return approx_co2_percentiles_from_silver(silver_vehicles(Landing(spark, folder)))


def emissions_rows_per_vehicle_from_silver(emissions: DataFrame) -> DataFrame:
    """How many vehicles have n silver emission rows, for each n."""
    e = emissions.filter(F.col("id").isNotNull())
    per_id = e.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("n").agg(F.count(F.lit(1)).alias("vehicles"))


def emissions_rows_per_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """How many vehicles have n silver emission rows, for each n, over silver rebuilt from a landing folder."""
    return emissions_rows_per_vehicle_from_silver(silver_emissions(Landing(spark, folder)))


def electric_share_from_silver(vehicles: DataFrame) -> DataFrame:
    """Share of a model year's vehicle ids that have an all-electric (atvType 'EV') row.

    Aggregated per (year, id) first and then per year, which counts distinct ids without the
    row duplication Spark uses for two different distinct counts in one aggregate.
    """
    v = vehicles.filter(F.col("year").isNotNull())
    per_id = v.groupBy("year", "id").agg(F.max(F.coalesce(F.col("atvType") == "EV", F.lit(False))).alias("ev"))
    out = per_id.groupBy("year").agg(
        F.count("id").alias("vehicles"),
        F.count(F.when(F.col("ev") & F.col("id").isNotNull(), 1)).alias("electric"),
    )
    return out.withColumn("share", F.try_divide(F.col("electric"), F.col("vehicles")))


def electric_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of a model year's vehicle ids that have an all-electric (atvType 'EV') row, over silver rebuilt from a landing folder."""
    return electric_share_from_silver(silver_vehicles(Landing(spark, folder)))


def area_score_pivot_from_silver(vehicles: DataFrame, emissions: DataFrame) -> DataFrame:
    """Mean smog rating per make, one column per sales area."""
    v, e = vehicles, emissions
    pairs = v.select("id", "make").dropna().distinct()
    joined = pairs.join(e.select("id", "salesArea", "score"), "id")
    pivot = joined.groupBy("make").pivot("salesArea", SALES_AREAS).agg(F.avg("score"))
    return pivot.select("make", *[F.col(str(a)).alias(f"area_{a}") for a in SALES_AREAS])


def area_score_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Mean smog rating per make, one column per sales area, over silver rebuilt from a landing folder."""
    return area_score_pivot_from_silver(*_silver(spark, folder))


def vehicle_emissions_detail_from_silver(vehicles: DataFrame, emissions: DataFrame) -> DataFrame:
    """Each silver vehicle row joined to each silver emission row of its id (unmatched kept once)."""
    v, e = vehicles, emissions
    return v.select("id", "make", "year", "co2").join(
        e.select("id", "efid", "salesArea", "score", "standard"), "id", "left"
    )


def vehicle_emissions_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Each silver vehicle row joined to each silver emission row of its id (unmatched kept once), over silver rebuilt from a landing folder."""
    return vehicle_emissions_detail_from_silver(*_silver(spark, folder))


def standard_co2_from_silver(vehicles: DataFrame, emissions: DataFrame) -> DataFrame:
    """Vehicles and mean valid CO2 per emission standard they are certified to."""
    v, e = vehicles, emissions
    pairs = e.filter(F.col("id").isNotNull()).select("id", "standard").distinct()
    joined = pairs.join(v.filter(valid_co2()).select("id", "co2"), "id")
    return joined.groupBy("standard").agg(
        F.countDistinct("id").alias("vehicles"), F.avg("co2").alias("mean_co2")
    )


def standard_co2(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles and mean valid CO2 per emission standard they are certified to, over silver rebuilt from a landing folder."""
    return standard_co2_from_silver(*_silver(spark, folder))


def flat_score_means_from_silver(vehicles: DataFrame, emissions: DataFrame) -> DataFrame:
    """Per make and year, score means over all joined emission rows (vehicles weighted by rows)."""
    v, e = vehicles, emissions
    pairs = v.select("id", "make", "year").dropna().distinct()
    joined = pairs.join(e.select("id", "score", "scoreAlt", "smartwayScore"), "id")
    return joined.groupBy("make", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("score").alias("score"),
        F.avg("scoreAlt").alias("scoreAlt"),
        F.avg("smartwayScore").alias("smartwayScore"),
    )


def flat_score_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per make and year, score means over all joined emission rows (vehicles weighted by rows), over silver rebuilt from a landing folder."""
    return flat_score_means_from_silver(*_silver(spark, folder))


def approx_distinct_models_from_silver(vehicles: DataFrame) -> DataFrame:
    """Approximate distinct model names per make, from mergeable HLL sketches.

    The sketch (lgConfigK 12, about 1.6% standard error) keeps an exact list of values while a
    make has few models, so small counts come out exact; it is built per partition and merged.
    """
    v = vehicles.dropna(subset=["make", "model"])
    return v.groupBy("make").agg(F.hll_sketch_estimate(F.hll_sketch_agg("model", 12)).alias("models"))


def approx_distinct_models(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct model names per make, over silver rebuilt from a landing folder."""
    return approx_distinct_models_from_silver(silver_vehicles(Landing(spark, folder)))


def approx_frequent_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle ids carrying at least 1% of all raw emission rows, with their row counts.

    Counts per id are aggregated map-side before the shuffle, so the hot id costs one row per
    map task; the threshold is a scalar subquery over the same scan.
    """
    e = Landing(spark, folder).extracts(EMISSIONS)
    total = e.select(F.count(F.lit(1))).scalar()
    per_id = e.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    return per_id.filter(F.col("rows") >= total * F.lit(0.01))


def orphan_emissions_from_silver(vehicles: DataFrame, emissions: DataFrame) -> DataFrame:
    """Vehicle ids with silver emission rows but no silver vehicle row, with their row counts."""
    v, e = vehicles, emissions
    per_id = e.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    return per_id.join(v.select("id").filter(F.col("id").isNotNull()), "id", "left_anti")


def orphan_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle ids with silver emission rows but no silver vehicle row, with their row counts, over silver rebuilt from a landing folder."""
    return orphan_emissions_from_silver(*_silver(spark, folder))


def conflicting_versions_from_silver(vehicles: DataFrame) -> DataFrame:
    """Vehicle ids with two or more distinct silver rows."""
    v = vehicles.filter(F.col("id").isNotNull())
    per_id = v.groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
    return per_id.filter(F.col("versions") >= 2)


def conflicting_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle ids with two or more distinct silver rows, over silver rebuilt from a landing folder."""
    return conflicting_versions_from_silver(silver_vehicles(Landing(spark, folder)))


def _sentinels(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs.append(F.count(F.when(F.col(c) == -1, 1)).alias(f"m_{c}"))
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{c}"))
    one = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `m_{c}`, `n_{c}`" for c in columns)
    return one.selectExpr(
        f"'{table}' AS table_name", f"stack({len(columns)}, {stack}) AS (column_name, minus_one, nulls)", "rows"
    ).select("table_name", "column_name", "rows", "minus_one", "nulls")


def sentinel_counts_from_silver(vehicles: DataFrame, emissions: DataFrame) -> DataFrame:
    """-1 'not available' values and NULLs in the silver measures gold averages or reports."""
    v, e = vehicles, emissions
    return _sentinels(v, "silver_vehicles", ["co2", "feScore", "ghgScore"]).unionByName(
        _sentinels(e, "silver_emissions", ["score", "scoreAlt", "smartwayScore"])
    )


def sentinel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """-1 'not available' values and NULLs in the silver measures gold averages or reports, over silver rebuilt from a landing folder."""
    return sentinel_counts_from_silver(*_silver(spark, folder))


def make_name_variants_from_silver(vehicles: DataFrame) -> DataFrame:
    """Make texts that differ only in case or surrounding white space, with their silver rows."""
    v = vehicles.filter(F.col("make").isNotNull())
    per_make = v.groupBy("make").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "folded", F.lower(F.regexp_replace("make", r"(?U)^\s+|\s+$", ""))
    )
    variants = per_make.groupBy("folded").agg(F.count(F.lit(1)).alias("__texts")).filter("__texts >= 2")
    return per_make.join(variants.select("folded"), "folded", "left_semi").select("folded", "make", "rows")


def make_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Make texts that differ only in case or surrounding white space, with their silver rows, over silver rebuilt from a landing folder."""
    return make_name_variants_from_silver(silver_vehicles(Landing(spark, folder)))


def _null_counts(df: DataFrame, table: str) -> DataFrame:
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"__n{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', `__n{i}`" for i, c in enumerate(cols))
    return one.selectExpr(
        f"'{table}' AS table_name", f"stack({len(cols)}, {stack}) AS (column_name, nulls)", "__rows AS rows"
    ).select("table_name", "column_name", "rows", "nulls")


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the two raw extract tables, one scan each."""
    landing = Landing(spark, folder)
    return _null_counts(landing.extracts(VEHICLES), "vehicle_extracts").unionByName(
        _null_counts(landing.extracts(EMISSIONS), "emission_extracts")
    )


def alternative_fuel_comparison_from_silver(vehicles: DataFrame, emissions: DataFrame) -> DataFrame:
    """CO2, fuel cost and smog rating of dual-fuel vehicles on either fuel, per pair of fuels.

    Both means of a pair cover the same rows: those where both values are known. Emission rows count
    once per pair of fuels, however many versions of their vehicle it has.
    """
    fuels = ["fuelType1", "fuelType2"]
    dual = vehicles.filter(F.col("fuelType2").isNotNull())
    measures = {"co2": ("co2", "co2A"), "cost": ("fuelCost08", "fuelCostA08"), "score": ("score", "scoreAlt")}
    rated = dual.select(*fuels, "id").distinct().join(emissions.select("id", "score", "scoreAlt"), "id").drop("id")
    rows = dual.select(*fuels, "id", *measures["co2"], *measures["cost"]).unionByName(rated, allowMissingColumns=True)
    means = []
    for name, pair in measures.items():
        a, b = map(skip_nan, pair)
        known = a.isNotNull() & b.isNotNull()
        if name != "cost":  # -1 stands for a value that is not available
            known &= (a != -1) & (b != -1)
        means += [F.avg(F.when(known, a)).alias(name), F.avg(F.when(known, b)).alias(f"{name}_alt")]
    return rows.groupBy(*fuels).agg(F.countDistinct("id").alias("vehicles"), *means)


def alternative_fuel_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Dual-fuel vehicles on either fuel, over silver rebuilt from a landing folder."""
    return alternative_fuel_comparison_from_silver(*_silver(spark, folder))
