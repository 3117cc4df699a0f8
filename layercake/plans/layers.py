"""Bronze, silver and gold, declared over the landing zone.

Bronze is what the daily loads leave behind: each extract row whose load is the first to hold its
key. Silver is the distinct bronze rows (emission scores as whole numbers, missing standard texts
as the word None). Gold is three aggregates: mean CO2 and barrels per make and year, mean scores
per vehicle, and both combined per make and year with scores as unweighted means of the
per-vehicle means.

These builders replay all loads in one Spark job. The incremental jobs in
:mod:`layercake.plans.daily` produce the same tables load by load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions.casts import skip_nan, to_nullable_int, to_text
from layercake.operators.aggregate import drop_null_keys, enrich, mean_by
from layercake.operators.keys import distinct_first_load_rows, first_load_rows
from layercake.sources.landing import (
    EMISSIONS,
    LOAD_DATE,
    SCORE_COLUMNS,
    VEHICLE_MEASURES,
    VEHICLES,
    Landing,
)

GROUP_KEYS = ["make", "year"]


def bronze_rows(landing: Landing, dataset: str, keys: Sequence[str] = ("id",), keep: Sequence[str] = ()) -> DataFrame:
    """Bronze of a dataset: rows from the first load holding their key, repeats kept.

    ``keep`` names extra columns to carry along (``file_id``, ``load_date``); by default the
    result has exactly the provider's columns.
    """
    cols = landing.columns(dataset)
    kept = first_load_rows(landing.rows_with_load(dataset), list(keys))
    return kept.select(*cols, *keep)


def clean_emissions(df: DataFrame) -> DataFrame:
    """Silver casts of emissions rows: whole-number scores (a fraction fails) and texts never NULL."""
    return df.withColumns(
        {c: to_nullable_int(c, c) for c in SCORE_COLUMNS}
        | {c: to_text(c) for c in ("standard", "stdText")}
    )


def silver_rows(landing: Landing, dataset: str) -> DataFrame:
    """Distinct bronze rows of a dataset over all its columns (NULL equal to NULL, text exact)."""
    return distinct_first_load_rows(landing.rows_with_load(dataset), ["id"], landing.columns(dataset))


def silver_vehicles(landing: Landing) -> DataFrame:
    """Distinct bronze vehicle rows over all columns, NULL equal to NULL, text compared exactly."""
    return silver_rows(landing, VEHICLES)


def silver_emissions(landing: Landing) -> DataFrame:
    """Distinct bronze emission rows, then the casts; deduplication comes first."""
    return clean_emissions(silver_rows(landing, EMISSIONS))


def vehicle_score_means(silver_e: DataFrame) -> DataFrame:
    """Mean score, scoreAlt and smartwayScore per non-NULL vehicle id (gold_emissions_agg)."""
    return mean_by(silver_e, ["id"], SCORE_COLUMNS)


def make_year_means(silver_v: DataFrame) -> DataFrame:
    """Mean co2 and barrels08 per non-NULL make and year (gold_vehicles_agg)."""
    return mean_by(silver_v, GROUP_KEYS, VEHICLE_MEASURES)


def make_year_scores(silver_v: DataFrame, score_means: DataFrame) -> DataFrame:
    """Gold combined table: vehicle means plus unweighted means of per-vehicle score means.

    Each silver vehicle row counts once, so a vehicle with two silver rows weighs twice. NULL
    make or year rows are dropped before the join so they are never shuffled.
    """
    vehicles = drop_null_keys(silver_v.select("id", *GROUP_KEYS, *VEHICLE_MEASURES), GROUP_KEYS)
    joined = enrich(vehicles, score_means, "id")
    return joined.groupBy(*GROUP_KEYS).agg(
        *[F.avg(skip_nan(m)).alias(m) for m in VEHICLE_MEASURES + SCORE_COLUMNS]
    )


def gold_tables(silver_v: DataFrame, means: DataFrame) -> dict[str, DataFrame]:
    """The three gold tables from silver vehicles and the mean scores per vehicle."""
    return {
        "gold_vehicles_agg": make_year_means(silver_v),
        "gold_emissions_agg": means,
        "gold_vehicles_emissions": make_year_scores(silver_v, means),
    }


# -- queries over a landing folder ------------------------------------------------------------


def silver_emissions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Silver emissions rebuilt from all loads in one pass."""
    return silver_emissions(Landing(spark, folder))


def gold_vehicles_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean CO2 and barrels per make and model year over silver vehicles."""
    return make_year_means(silver_vehicles(Landing(spark, folder)))


def gold_emissions_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean smog and efficiency scores per vehicle id over silver emissions."""
    return vehicle_score_means(silver_emissions(Landing(spark, folder)))


def gold_vehicles_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """Per make and year: mean CO2 and barrels, and unweighted means of per-vehicle score means."""
    landing = Landing(spark, folder)
    return make_year_scores(silver_vehicles(landing), vehicle_score_means(silver_emissions(landing)))


def order_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """gold_vehicles_agg sorted by make (code point order) then year, for presentation."""
    return mean_by(silver_vehicles(Landing(spark, folder)), GROUP_KEYS, VEHICLE_MEASURES, ordered=True)


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The id column of bronze vehicles, one row per bronze row, as the incremental load reads it."""
    return bronze_rows(Landing(spark, folder), VEHICLES).select("id")


def drop_null_keys_query(spark: SparkSession, folder: str) -> DataFrame:
    """Silver vehicle rows with non-NULL make and year, keeping id, make, year and the measures."""
    silver = silver_vehicles(Landing(spark, folder))
    return drop_null_keys(silver.select("id", *GROUP_KEYS, *VEHICLE_MEASURES), GROUP_KEYS)


def new_rows_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """For each emissions load after the first, its rows whose id no earlier load holds."""
    landing = Landing(spark, folder)
    rows = landing.rows_with_load(EMISSIONS)
    kept = first_load_rows(rows, ["id"])
    first_load = landing.files(EMISSIONS).select(F.min(LOAD_DATE)).scalar()
    cols = landing.extracts(EMISSIONS).columns
    return kept.filter(F.col(LOAD_DATE) > first_load).select(LOAD_DATE, *cols)


def left_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Every silver vehicle row with its id's mean emission scores (NULL when none)."""
    landing = Landing(spark, folder)
    vehicles = silver_vehicles(landing).select("id", "make", "model", "year", *VEHICLE_MEASURES)
    return enrich(vehicles, vehicle_score_means(silver_emissions(landing)), "id")


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Emission rows without file_id, one per distinct combination, NULL equal to NULL."""
    landing = Landing(spark, folder)
    return landing.extracts(EMISSIONS).drop("file_id").distinct()


def cast_nullable_int(spark: SparkSession, folder: str) -> DataFrame:
    """Emission scores as whole BIGINTs per input row; any fractional score fails the job."""
    e = Landing(spark, folder).extracts(EMISSIONS)
    return e.select("file_id", "id", *[to_nullable_int(c, c).alias(c) for c in SCORE_COLUMNS])


def cast_string(spark: SparkSession, folder: str) -> DataFrame:
    """Emission standard code and text as non-NULL text, missing values written as None."""
    e = Landing(spark, folder).extracts(EMISSIONS)
    return e.select("file_id", "id", to_text("standard").alias("standard"), to_text("stdText").alias("stdText"))


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored emission extracts, whole, with their stored schema."""
    return Landing(spark, folder).extracts(EMISSIONS)
