"""The daily run from raw CSV files of the inbox: parse, set aside what cannot be loaded, then all layers.

All files of a dataset that land on one UTC day are one load. The lines of a load are parsed once; its
good records go on to bronze, the others to a table of set-aside records with the reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions.casts import utc_date
from layercake.operators.keys import new_rows
from layercake.plans.daily import GOLD, Names, refresh
from layercake.session import fresh_path
from layercake.sources import inbox
from layercake.sources.landing import EMISSIONS, LOAD_DATE, VEHICLES, Landing, read_table
from layercake.sources.tables import TableStore

SOURCES = ("file_name", "line_no")
VEHICLE_TABLES = Names("bronze_vehicles", "silver_vehicles", SOURCES)
EMISSION_TABLES = Names("bronze_emissions", "silver_emissions", SOURCES)
#: As the inbox scans type them, but scores are whole numbers.
FIELDS = inbox.FIELDS | {EMISSIONS: inbox.EMISSION_FIELDS | dict.fromkeys(inbox.SCORES, "bigint")}


class CsvLoads:
    """Loads of raw CSV files, for the jobs that take their loads from a :class:`Landing`.

    ``lines`` holds the files line by line and ``files`` says when each landed. Records that cannot be
    loaded are kept in ``store`` as ``set_aside_<dataset>``, each once.
    """

    def __init__(self, spark: SparkSession, lines: DataFrame, files: DataFrame, store: TableStore):
        self.spark, self.lines, self.store = spark, lines, store
        self.files = files.select("file_name", inbox.dataset_of(F.col("file_name")).alias("dataset"), utc_date("arrived_at").alias(LOAD_DATE))

    def columns(self, dataset: str) -> list[str]:
        return [*SOURCES, *FIELDS[dataset]]

    def load_dates(self, dataset: str) -> list[date]:
        """The days on which files of a dataset landed, in ascending order."""
        days = self.files.filter(F.col("dataset") == dataset).select(LOAD_DATE).distinct().orderBy(LOAD_DATE)
        return [r[0] for r in days.collect()]

    def rows_with_load(self, dataset: str, days: Sequence[date]) -> DataFrame:
        """Parse the files of these loads and return their good records; the others are set aside."""
        files = self.files.filter((F.col("dataset") == dataset) & F.col(LOAD_DATE).isin(*days)).select("file_name", LOAD_DATE)
        parsed = inbox.parsed(self.lines.join(files, "file_name", "left_semi"), dataset, FIELDS[dataset])
        path = fresh_path(self.spark, f"records-{dataset}")
        parsed.join(files, "file_name").write.parquet(path)
        records = self.spark.read.parquet(path)
        table, bad = f"set_aside_{dataset}", records.filter(F.col("reason").isNotNull()).select(*SOURCES, "reason", "record")
        if self.store.create(table, bad) is None:
            self.store.append(table, new_rows(bad, self.store.read(table), SOURCES))
        return records.filter(F.col("reason").isNull()).drop("reason", "record")


def run_from_csv(lines: DataFrame, files: DataFrame, store: TableStore) -> DataFrame:
    """Apply all loads not yet done to bronze, rebuild silver and publish gold; returns the combined gold table.

    A failing dataset neither stops nor undoes the other, but gold keeps its previous version.
    """
    result = refresh(CsvLoads(store.spark, lines, files, store), store, VEHICLE_TABLES, EMISSION_TABLES)
    for branch in (result.vehicles, result.emissions):
        if isinstance(branch, BaseException):
            raise branch
    return store.read("gold_vehicles_emissions", GOLD)


def csv_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Gold per make and year from the folder's raw CSV files."""
    store = TableStore(spark, fresh_path(spark, "csv-daily-run"))
    return run_from_csv(Landing(spark, folder).lines(), read_table(spark, folder, "inbox_files"), store)
