"""Streaming ingestion of landed extract files.

The stream finds parquet files of extract rows (each carrying its ``file_id``) as they land. It carries only the
file ids in them; the rows are then read from the landed files as a table, so each step reads just the columns it needs.
Each micro-batch is split into its loads (files of one UTC arrival day, looked up in the file
manifest) and applied in ascending day with the same rule as the batch job, so the result does
not depend on where batch boundaries fall: a day split over two batches still keeps every row of
its new ids, because known ids are read only from earlier days' parts.

``foreachBatch`` may replay an epoch after a failure. The loads applied by the newest epoch are
recorded in the table's commit log together with the rows, so a replayed epoch does not append them
again. Work that follows the loads (silver, means) comes next and may run twice with one result; only
then are their files listed as finished in a table of their own. A finished ``file_id`` that lands
again, in a later batch or twice in one, adds nothing. A landed parquet file must therefore hold all
rows of the extract files in it.

The ``files`` argument of the jobs is called once per micro-batch and should read the manifest
afresh (a new :class:`~layercake.sources.landing.Landing` handle), so files delivered after the
stream started are found.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layercake.operators.keys import new_rows, shares_a_key
from layercake.plans.daily import Names, apply_loads, merge_silver, runs_of_loads
from layercake.plans.layers import clean_emissions
from layercake.sources.landing import BROADCAST_LIMIT_BYTES, LOAD_DATE, SCORE_COLUMNS
from layercake.sources.tables import TableStore
from layercake.functions.casts import skip_nan

PROGRESS = "stream_progress"
#: Columns with the landed file that a streamed row came in, the delivery it is part of, and its time.
LANDED, DELIVERY, LANDED_AT = "__landed_file", "__delivery", "__landed_at"
#: generous width of one row of the list of landed files, most of it the path
LANDED_ROW_BYTES = 512


def delivery_of(path: Column, source: str) -> Column:
    """Id of the delivery that a landed file is part of; the file's own path if nothing tells."""
    write = F.regexp_extract(path, r"/part-[0-9]+-([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})[^/]*$", 1)
    root = re.sub("^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", source).rstrip("/")
    folder = F.regexp_extract(path, re.escape(root) + "/+(.+)/[^/]+$", 1)
    return F.when(write != "", write).when(folder != "", folder).otherwise(path)


def _is_pattern(source: str) -> bool:
    return re.search(r"[*?{\[]", source) is not None


def landed_rows(spark: SparkSession, source: str, schema: StructType, paths: Sequence[str]) -> DataFrame:
    """The rows of landed files, each with the file it came in."""
    reader = spark.read.schema(schema)
    if not _is_pattern(source):
        reader = reader.option("basePath", source)  # columns may be stored as folder names
    # the paths come URL-encoded, and must not be taken for patterns
    exact = [re.sub(r"([\\*?{}\[\]])", r"\\\1", unquote(path)) for path in paths]
    return reader.parquet(*exact).select("*", F.col("_metadata.file_path").alias(LANDED))


def run_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None = None,
    one_delivery: bool = False,
) -> None:
    """Process every landed file not processed before, then stop (``availableNow``).

    ``on_batch`` gets one row per extract file and landed file that holds rows of it. ``one_delivery`` says that
    all files under ``source`` are parts of a single delivery, however many writes they came in.
    """
    delivery = F.lit(source) if one_delivery else delivery_of(F.col(LANDED), source)

    def found(batch: DataFrame, epoch: int) -> None:
        on_batch(batch.distinct().withColumn(DELIVERY, delivery), epoch)

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source)
        .select("file_id", F.col("_metadata.file_path").alias(LANDED), F.col("_metadata.file_modification_time").alias(LANDED_AT))
        .writeStream.foreachBatch(found)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def apply_batch(
    landed: DataFrame,
    epoch: int,
    read: Callable[[Sequence[str]], DataFrame],
    files: Callable[[], DataFrame],
    store: TableStore,
    table: str,
    keys: Sequence[str] = ("id",),
    after_loads: Callable[[Sequence[str]], None] | None = None,
) -> dict[str, int]:
    """Apply a micro-batch's loads as if in ascending day, together; returns rows appended per load.

    ``read`` gives the rows of landed files by their paths (:func:`landed_rows`).
    """
    finished = f"{table}_files"
    landed = landed.persist()
    listed = landed
    first = landed.groupBy("file_id").agg(F.min(F.struct(LANDED_AT, DELIVERY))[DELIVERY].alias("first"))
    if store.current(finished) is not None:
        known = store.read(finished)
        if DELIVERY not in known.columns:
            # listed without their deliveries: nothing can be added to these files
            store.replace(finished, known.select("file_id", F.lit("").alias(LANDED), F.lit("").alias(DELIVERY)))
            known = store.read(finished)
        landed = new_rows(landed, known, ["file_id", LANDED])
        earlier = known.groupBy("file_id").agg(F.min(DELIVERY).alias("earlier"))
        first = first.join(earlier, "file_id", "left").select("file_id", F.coalesce("earlier", "first").alias("first"))
    landed = landed.join(first, "file_id").join(files().select("file_id", LOAD_DATE), "file_id")
    landed = landed.withColumn("again", F.col(DELIVERY) != F.col("first")).persist()
    unclear = F.col("again") & (F.col(DELIVERY) == F.col(LANDED)) & (F.col("first") != "")
    found = landed.groupBy(LOAD_DATE).agg(F.min("again"), F.max(F.when(unclear, F.col(LANDED)))).orderBy(LOAD_DATE).collect()
    for _, _, path in found:
        if path is not None:
            raise ValueError(f"{path} holds rows of an extract file that landed before: land each delivery in a folder of its own")
    days = [day for day, again, _ in found if not again]
    landed_once = landed.filter(~F.col("again")).select("file_id", LANDED, DELIVERY, LOAD_DATE)
    paths = [path for (path,) in landed_once.select(LANDED).distinct().collect()]
    if paths:
        of_load = landed_once.select("file_id", LANDED, LOAD_DATE)
        if of_load.count() * LANDED_ROW_BYTES <= BROADCAST_LIMIT_BYTES:
            of_load = F.broadcast(of_load)
        rows = read(paths).join(of_load, ["file_id", LANDED]).drop("file_id", LANDED)
    progress = store.meta(table).get(PROGRESS, {})
    done = set(progress["loads"]) if progress.get("epoch") == epoch else set()
    out = {}
    for run in runs_of_loads(store, table, [day for day in days if day.isoformat() not in done]):
        done |= {day.isoformat() for day in run}
        part = rows.filter(F.col(LOAD_DATE).isin(run))
        out |= apply_loads(store, table, part, keys, run, extra_meta={PROGRESS: {"epoch": epoch, "loads": sorted(done)}})
    if days:
        if after_loads is not None:
            after_loads([day.isoformat() for day in days])
        names = landed_once.select("file_id", LANDED, DELIVERY)
        if store.create(finished, names) is None:
            store.append(finished, names)
    landed.unpersist()
    listed.unpersist()
    return out


def ingest_arrivals(
    spark: SparkSession,
    source: str,
    schema: StructType,
    files: Callable[[], DataFrame],
    store: TableStore,
    table: str,
    checkpoint: str,
    keys: Sequence[str] = ("id",),
    max_files_per_trigger: int | None = None,
    one_delivery: bool = False,
) -> None:
    """Stream newly landed files into a bronze table, each arrival day as one load."""
    def on_batch(landed: DataFrame, epoch: int) -> None:
        apply_batch(landed, epoch, lambda paths: landed_rows(spark, source, schema, paths), files, store, table, keys)

    run_stream(spark, source, schema, checkpoint, on_batch, max_files_per_trigger, one_delivery)


def stream_silver(
    spark: SparkSession,
    source: str,
    schema: StructType,
    files: Callable[[], DataFrame],
    store: TableStore,
    names: Names,
    checkpoint: str,
    emissions: bool = False,
    max_files_per_trigger: int | None = None,
    one_delivery: bool = False,
) -> None:
    """Stream landed files into bronze and merge each load's new rows into silver."""
    def merge(loads: Sequence[str]) -> None:
        delta = store.read(names.bronze, parts=lambda m: m.get("load") in loads)
        merge_silver(store, names, delta, emissions)

    def on_batch(landed: DataFrame, epoch: int) -> None:
        apply_batch(landed, epoch, lambda paths: landed_rows(spark, source, schema, paths), files, store, names.bronze, after_loads=merge)

    run_stream(spark, source, schema, checkpoint, on_batch, max_files_per_trigger, one_delivery)


def upsert(store: TableStore, table: str, rows: DataFrame, key: str) -> int:
    """Replace the rows of ``table`` whose key occurs in ``rows``, as one new version.

    When no key of ``rows`` is in the table yet (the usual case: a load brings new ids), a
    key-only probe shows it and the rows are appended; otherwise the table is rewritten.
    """
    if store.current(table) is None:
        return store.create(table, rows) or 0
    current = store.read(table)
    if not shares_a_key(rows, current, [key]):
        return store.append(table, rows)
    kept = current.join(rows.select(key), key, "left_anti")
    return store.replace(table, kept.unionByName(rows))


def stream_score_means(
    spark: SparkSession,
    source: str,
    schema: StructType,
    files: Callable[[], DataFrame],
    store: TableStore,
    bronze: str,
    means: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    one_delivery: bool = False,
) -> None:
    """Stream emissions files into bronze and keep per-vehicle mean scores current.

    After the loads of a micro-batch, the means of the ids they appended are recomputed from all their distinct
    bronze rows (a key-filtered read) and upserted; other ids keep their means.
    """
    def refresh(loads: Sequence[str]) -> None:
        touched = store.read(bronze, parts=lambda m: m.get("load") in loads).select("id").filter(F.col("id").isNotNull()).distinct()
        rows = store.read(bronze).join(touched, "id", "left_semi")
        silver = clean_emissions(rows.distinct())
        new = silver.groupBy("id").agg(*[F.avg(skip_nan(c)).alias(c) for c in SCORE_COLUMNS])
        upsert(store, means, new, "id")

    def on_batch(landed: DataFrame, epoch: int) -> None:
        apply_batch(landed, epoch, lambda paths: landed_rows(spark, source, schema, paths), files, store, bronze, after_loads=refresh)

    run_stream(spark, source, schema, checkpoint, on_batch, max_files_per_trigger, one_delivery)


def stream_file_counts(
    spark: SparkSession,
    rows_sources: dict[str, str],
    rows_schemas: dict[str, StructType],
    manifest_source: str,
    manifest_schema: StructType,
    files: DataFrame,
    store: TableStore,
    table: str,
    checkpoint: str,
) -> None:
    """Files and rows per dataset and extract date, counting every file however late it lands.

    The manifest stream contributes one file per delivered file and the row streams one row per
    extract row; both are windowed by extract date (one-day tumbling windows) and summed. No
    watermark is set, so no late file is ever dropped; the state is one row per dataset and day.
    """
    # event time at 00:00 UTC of the extract date, so one-day windows are UTC calendar days
    day = F.window(F.timestamp_seconds(F.unix_date("extract_date").cast("bigint") * 86400), "1 day")
    manifest = spark.readStream.schema(manifest_schema).parquet(manifest_source).select(
        "dataset", day.alias("w"), F.lit(1).alias("files"), F.lit(0).alias("rows")
    )
    parts = [manifest]
    # the window is worked out once per file, not once per row
    lookup = files.select("file_id", "dataset", day.alias("w"))
    for dataset, src in rows_sources.items():
        s = spark.readStream.schema(rows_schemas[dataset]).parquet(src).select("file_id")
        parts.append(s.join(lookup, "file_id").select("dataset", "w", F.lit(0).alias("files"), F.lit(1).alias("rows")))
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)
    counts = events.groupBy("dataset", "w").agg(
        F.sum("files").cast("bigint").alias("files"), F.sum("rows").cast("bigint").alias("rows")
    )
    start = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int"))
    counts = counts.select("dataset", start.alias("extract_date"), "files", "rows")

    def on_batch(batch: DataFrame, epoch: int) -> None:
        store.replace(table, batch)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
