"""Queries over the raw CSV inbox: typed scans, quarantine, header drift, type inference, loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.operators.keys import first_load_rows, new_rows
from layercake.plans.daily import DONE, apply_load
from layercake.session import fresh_path
from layercake.sources import inbox
from layercake.sources.landing import Landing
from layercake.sources.tables import TableStore


def scan_and_report(lines: DataFrame, dataset: str, rejected: str) -> DataFrame:
    """Typed records of a dataset's inbox files; the names of rejected files are written to the folder ``rejected``."""
    result = inbox.scan(lines, dataset)
    result.rejected.write.parquet(rejected)
    return result.rows


def csv_scan_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of the inbox vehicle files, columns matched by header name."""
    return scan_and_report(Landing(spark, folder).lines(), "vehicles", fresh_path(spark, "rejected-vehicle-files"))


def csv_scan_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of the inbox emissions files, columns matched by header name."""
    return scan_and_report(Landing(spark, folder).lines(), "emissions", fresh_path(spark, "rejected-emission-files"))


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records that cannot be loaded, with the reason; their raw text is written to a quarantine folder."""
    bad = inbox.quarantine(Landing(spark, folder).lines())
    target = fresh_path(spark, "quarantine")
    bad.write.partitionBy("reason").parquet(target)
    stored = "file_name string, line_no bigint, record string, reason string"
    return spark.read.schema(stored).parquet(target).select("file_name", "line_no", "reason")


def csv_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, extra and reordered columns of each inbox file against its dataset's reference header."""
    return inbox.header_drift(Landing(spark, folder).lines())


def csv_infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """The type each inbox file's values imply for each of its header columns."""
    return inbox.infer_types(Landing(spark, folder).lines())


def load_inbox(spark: SparkSession, lines: DataFrame, dataset: str, store: TableStore, table: str) -> list[str]:
    """Load each accepted inbox file as its own load, in file name order; return the rejected files.

    A record is kept when no earlier file holds its id (NULL ids as one id). The first file
    creates the table; all other pending files are applied in one job (first file of an id among
    them, minus ids the table already holds) and committed together, one entry per file. Files
    already recorded as loaded are skipped, so a rerun adds nothing. The rejected files are also stored
    as ``<table>_rejected``; when every file is rejected, the table exists without rows. Only file names
    reach the driver.
    """
    result = inbox.scan(lines, dataset)
    store.replace(f"{table}_rejected", result.rejected)
    rejected = sorted(r[0] for r in store.read(f"{table}_rejected").collect())
    names = sorted(r[0] for r in inbox.headers(lines).filter(F.col("dataset") == dataset).select("file_name").collect())
    done = set(store.meta(table).get(DONE, []))
    pending = [n for n in names if n not in done and n not in rejected]
    rows = result.rows
    if not pending:
        store.create(table, rows.limit(0))
        return rejected
    if store.current(table) is None:
        first = pending.pop(0)
        apply_load(store, table, rows.filter(F.col("file_name") == first), ["id"], first)
        done.add(first)
    if pending:
        batch = rows.filter(F.col("file_name").isin(pending))
        kept = first_load_rows(batch.withColumn("__file", F.col("file_name")), ["id"], load_col="__file")
        kept = new_rows(kept, store.read(table), ["id"])
        store.append_by_value(table, kept, "__file", pending, meta={DONE: sorted(done | set(pending))})
    return rejected


def _inbox_load(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    store = TableStore(spark, fresh_path(spark, f"inbox-{dataset}"))
    table = f"bronze_{dataset}"
    load_inbox(spark, Landing(spark, folder).lines(), dataset, store, table)
    return store.read(table)


def inbox_vehicles_load(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze vehicles loaded from the inbox files, one file per load, first file of an id winning."""
    return _inbox_load(spark, folder, "vehicles")


def inbox_emissions_load(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze emissions loaded from the inbox files, one file per load, first file of an id winning."""
    return _inbox_load(spark, folder, "emissions")
