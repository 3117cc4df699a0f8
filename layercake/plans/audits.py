"""Audits of the landing zone: what each load brought, what the first-load rule rejected, and
how delivered files relate to each other and to their manifest.

Per-file counts are aggregated before they meet the manifest, so the join carries one row per
file rather than one per extract row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.functions.casts import text_date
from layercake.operators.keys import ROW_DIGEST, distinct_first_load_rows, first_load_rows, rows_not_in, split_by_first_load, with_row_digest
from layercake.plans.layers import GROUP_KEYS, make_year_means
from layercake.session import fresh_path
from layercake.sources.landing import EMISSIONS, LOAD_DATE, VEHICLE_MEASURES, VEHICLES, Landing
from layercake.sources.tables import TableStore

DATASETS = (VEHICLES, EMISSIONS)


def _rows_per_file(landing: Landing) -> DataFrame:
    parts = [
        landing.extracts(d).groupBy("file_id").agg(F.count(F.lit(1)).alias("rows")) for d in DATASETS
    ]
    return parts[0].unionByName(parts[1]).groupBy("file_id").agg(F.sum("rows").alias("rows"))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily load and dataset: files, rows read, rows appended to bronze, rows rejected."""
    landing = Landing(spark, folder)
    out = []
    for d in DATASETS:
        files = landing.files(d)
        read = landing.extracts(d).groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
        per_load = (
            files.join(read, "file_id", "left")
            .groupBy(LOAD_DATE)
            .agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_read"))
        )
        kept = first_load_rows(landing.rows_with_load(d), ["id"])
        appended = kept.groupBy(LOAD_DATE).agg(F.count(F.lit(1)).alias("rows_appended"))
        out.append(
            per_load.join(appended, LOAD_DATE, "left").select(
                LOAD_DATE,
                F.lit(d).alias("dataset"),
                "files",
                "rows_read",
                F.coalesce("rows_appended", F.lit(0)).alias("rows_appended"),
            )
        )
    both = out[0].unionByName(out[1])
    return both.withColumn("rows_rejected", F.col("rows_read") - F.col("rows_appended"))


def manifest_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered file's declared row count against the rows actually received."""
    landing = Landing(spark, folder)
    files = landing.files().select("file_id", "dataset", "declared_rows")
    joined = files.join(_rows_per_file(landing), "file_id", "left")
    actual = F.coalesce("rows", F.lit(0))
    return joined.select(
        "file_id",
        "dataset",
        "declared_rows",
        actual.alias("actual_rows"),
        F.when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("declared_rows") == actual, "match")
        .otherwise("mismatch")
        .alias("status"),
    )


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that landed on a later UTC day than their extract date, and by how many days."""
    files = Landing(spark, folder).files()
    return files.filter(F.col(LOAD_DATE) > F.col("extract_date")).select(
        "file_id",
        "dataset",
        "extract_date",
        F.col(LOAD_DATE).alias("arrival_date"),
        F.datediff(LOAD_DATE, "extract_date").cast("bigint").alias("days_late"),
    )


def _content_signature(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per file: row count and two independent order-free sums of 64-bit row hashes.

    A row's hash covers every column and a NULL mask, so (NULL, 'a') and ('a', NULL) differ.
    Sums are exact decimals, so equal multisets always give equal signatures; two different
    multisets agreeing on both 64-bit sums and the count is a 2^-128 event.
    """
    mask = F.concat_ws("", *[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    h1 = F.xxhash64(mask, *columns)
    h2 = F.xxhash64(F.lit("layercake"), mask, *[F.col(c).cast("string") for c in columns])
    return rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(h1.cast("decimal(38,0)")).alias("s1"),
        F.sum(h2.cast("decimal(38,0)")).alias("s2"),
    )


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose rows repeat exactly an earlier delivered file of the same dataset."""
    landing = Landing(spark, folder)
    out = []
    for d in DATASETS:
        sig = _content_signature(landing.extracts(d), landing.columns(d))
        files = landing.files(d).select("file_id", "arrived_at").join(sig, "file_id")
        w = Window.partitionBy("n", "s1", "s2").orderBy("arrived_at", "file_id")
        ranked = files.withColumn("original_file_id", F.first("file_id").over(w))
        out.append(
            ranked.filter(F.col("file_id") != F.col("original_file_id")).select(
                "file_id", F.lit(d).alias("dataset"), "original_file_id"
            )
        )
    return out[0].unionByName(out[1])


def rejected_vehicle_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle rows dropped by first-load-wins although they differ from every bronze row of their id.

    Only the columns of the result are shuffled; a digest of the whole row tells whether bronze has it.
    """
    landing = Landing(spark, folder)
    shown = ["file_id", "id", "modifiedOn", "co2", "barrels08", "comb08"]
    rows = with_row_digest(landing.rows_with_load(VEHICLES), landing.columns(VEHICLES)).filter(F.col("id").isNotNull())
    kept, rejected = split_by_first_load(rows.select(*shown, LOAD_DATE, *ROW_DIGEST), ["id"])
    return rows_not_in(rejected, kept, ["id", *ROW_DIGEST]).select(*shown)


def rejected_emission_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle id, emission rows lost to first-load-wins that bronze does not hold."""
    landing = Landing(spark, folder)
    cols = landing.columns(EMISSIONS)
    kept, rejected = split_by_first_load(landing.rows_with_load(EMISSIONS), ["id"])
    bronze = kept.select(*cols).filter(F.col("id").isNotNull())
    lost = rows_not_in(rejected.filter(F.col("id").isNotNull()), bronze, cols)
    return lost.groupBy("id").agg(
        F.count(F.lit(1)).alias("lost_rows"), F.countDistinct("efid").alias("lost_families")
    )


def latest_versions(rows: DataFrame, columns: list[str], arrived: str = "arrived_at", file_id: str = "file_id") -> DataFrame:
    """One row per id: the newest modifiedOn date wins, then the later arrival, then the larger file.

    The rule ignores stale versions and gives the same table in any merge order, so a current
    table and a new load merge with the same call. The winner is a grouped max over a struct,
    aggregated partially before the shuffle. The result keeps ``arrived`` and ``file_id``.
    """
    order = F.struct(text_date("modifiedOn").alias("d"), F.col(arrived).alias("a"), F.col(file_id).alias("f"))
    value = F.struct(*columns, F.col(arrived).alias(arrived), F.col(file_id).alias(file_id))
    best = rows.groupBy("id").agg(F.max_by(value, order).alias("__v"))
    return best.select("__v.*")


def upsert_latest(store: TableStore, table: str, rows: DataFrame, columns: list[str]) -> int:
    """Merge delivered versions into the id-keyed table, keeping only each id's newest version."""
    incoming = rows.select(*columns, "arrived_at", "file_id")
    if store.current(table) is not None:
        incoming = store.read(table).unionByName(incoming)
    return store.replace(table, latest_versions(incoming, columns))


def latest_vehicle_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per vehicle id, upserted load by load into an id-keyed table."""
    landing = Landing(spark, folder)
    cols = landing.columns(VEHICLES)
    rows = landing.rows_with_load(VEHICLES, extra=("arrived_at",)).filter(F.col("id").isNotNull())
    store = TableStore(spark, fresh_path(spark, "latest-versions"))
    days = landing.load_dates(VEHICLES)
    if days:
        upsert_latest(store, "vehicles_current", rows.filter(F.col(LOAD_DATE) == F.lit(days[0])), cols)
        upsert_latest(store, "vehicles_current", rows.filter(F.col(LOAD_DATE) > F.lit(days[0])), cols)
        return store.read("vehicles_current").select(*cols)
    return latest_versions(rows, cols).select(*cols)


def version_age() -> Column:
    """What orders the delivered rows of a vehicle: modification date, then arrival, then file."""
    # an unreadable date is older than any other
    modified = F.coalesce(text_date("modifiedOn"), F.lit("0001-01-01").cast("date"))
    return F.struct(modified.alias("modified"), "arrived_at", "file_id")


def current_vehicles(rows: DataFrame, silver: DataFrame) -> DataFrame:
    """The newest delivered rows of every vehicle, by their ``age`` (:func:`version_age`).

    Exact repeats count once; rows of the newest file that differ all stay. Rows without an id cannot be
    told apart, so silver's are taken. ``rows`` are all delivered rows; the result has silver's columns.
    """
    rows = rows.filter(F.col("id").isNotNull())
    newest = rows.groupBy("id").agg(F.max("age").alias("age"))  # narrow rows find the winner
    return rows.join(newest, ["id", "age"], "left_semi").select(*silver.columns).distinct().unionByName(silver.filter(F.col("id").isNull()))


def gold_against_current(spark: SparkSession, folder: str) -> DataFrame:
    """Published means per make and year beside those of the newest delivered values.

    Whole rows are read once, to store the columns that the means need; a digest of the whole row tells
    distinct rows apart. Both sides are built from the stored columns.
    """
    landing = Landing(spark, folder)
    shown = ["id", *GROUP_KEYS, *VEHICLE_MEASURES, *ROW_DIGEST]
    rows = with_row_digest(landing.rows_with_load(VEHICLES, extra=("arrived_at",)), landing.columns(VEHICLES))
    path = fresh_path(spark, "vehicle-measures")
    rows.select(*shown, LOAD_DATE, version_age().alias("age")).write.parquet(path)
    rows = spark.read.parquet(path)
    silver = distinct_first_load_rows(rows, ["id"], shown)
    names = {c: f"current_{c}" for c in VEHICLE_MEASURES}
    current = make_year_means(current_vehicles(rows, silver)).withColumnsRenamed(names)
    both = make_year_means(silver).join(current, GROUP_KEYS, "full")
    return both.select(*GROUP_KEYS, *[c for pair in names.items() for c in pair])


def vehicle_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct version of each vehicle record with its first and last delivery."""
    landing = Landing(spark, folder)
    cols = landing.columns(VEHICLES)
    rows = landing.rows_with_load(VEHICLES, extra=("arrived_at",)).filter(F.col("id").isNotNull())
    versions = rows.groupBy(*cols).agg(
        F.min("arrived_at").alias("first_arrived"),
        F.max("arrived_at").alias("last_arrived"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return versions.select(
        "id", "modifiedOn", "co2", "barrels08", "comb08", "first_arrived", "last_arrived", "deliveries"
    )
