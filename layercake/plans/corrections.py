"""Corrections of stored layers: take back recalled files, and bring back emission rows that were lost.

Both mend the tables that the daily run built instead of building them anew. Every table changes in one
step and remembers which correction it holds, so a correction that stopped half-way is finished by
running it again, and one that is complete changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.operators.keys import distinct_first_load_rows, first_load_rows, new_rows, null_safe_match, rows_not_in, stored_keys
from layercake.plans.daily import DONE, EMISSION_TABLES, GOLD, VEHICLE_TABLES, Names, publish_gold, rebuild_silver, refresh
from layercake.plans.layers import clean_emissions
from layercake.session import fresh_path
from layercake.sources.landing import EMISSIONS, SCORE_COLUMNS, VEHICLES, Landing
from layercake.sources.tables import TableStore

RECALLED = "recalled"
BUILT_FROM = "built_from"
BRANCHES = {VEHICLES: VEHICLE_TABLES, EMISSIONS: EMISSION_TABLES}


def recall_files(landing: Landing, store: TableStore, file_ids: Sequence[int], branches: Mapping[str, Names] = BRANCHES) -> None:
    """Mend bronze, silver and gold as if these files had never been delivered.

    Only ids that a recalled file holds are looked up again in the other files: rows of another file
    of the same load stay, an id that only a later load holds now has that load's rows, and one without
    any other file disappears. Silver must be up to date with bronze. Later runs of the daily job need
    ``Landing(recalled=...)`` with the same files.
    """
    rest = Landing(landing.spark, landing.folder, landing.by_extract_date, (*landing.recalled, *file_ids))
    recalled = sorted(rest.recalled)

    def mended(table: str, group: str | None = None) -> bool:
        return set(recalled) <= set(store.meta(group or table).get(RECALLED, []))

    def put(table: str, ids: DataFrame, again: DataFrame) -> None:
        meta = {k: v for k, v in store.meta(table).items() if k != "rows"} | {RECALLED: recalled}
        store.replace(table, new_rows(store.read(table), ids, ["id"]).unionByName(again), meta=meta)

    for dataset, names in branches.items():
        if mended(names.bronze) and mended(names.silver):
            continue
        cols = rest.columns(dataset)
        ids = landing.extracts(dataset).filter(F.col("file_id").isin(*file_ids)).select(F.col("id").alias("__id")).distinct()
        ids = stored_keys(ids, "recalled-ids")[0]
        loads = set(store.meta(names.bronze).get(DONE, []))
        rows = rest.rows_with_load(dataset, days=[d for d in rest.load_dates(dataset) if d.isoformat() in loads])
        path = fresh_path(store.spark, "rows-of-recalled-ids")
        rows.join(ids, null_safe_match(rows, ids, [("id", "__id")]), "left_semi").write.parquet(path)
        rows = store.spark.read.parquet(path)
        ids = ids.select(F.col("__id").alias("id"))
        if not mended(names.bronze):
            put(names.bronze, ids, first_load_rows(rows, ["id"]).select(*cols))
        if not mended(names.silver):
            again = distinct_first_load_rows(rows, ["id"], cols)
            put(names.silver, ids, clean_emissions(again) if dataset == EMISSIONS else again)
    if not mended(GOLD):
        publish_gold(store, branches[VEHICLES], branches[EMISSIONS], meta={RECALLED: recalled})


def restore_lost_rows(landing: Landing, store: TableStore, branches: Mapping[str, Names] = BRANCHES) -> int:
    """Add the emission rows to bronze that it does not hold, and bring silver and gold in line; returns their number.

    The daily run drops rows of a vehicle that an earlier load brought, also where they are new. Rows are
    compared in all columns, before any conversion.
    """
    names, cols = branches[EMISSIONS], landing.columns(EMISSIONS)
    delivered = landing.rows_with_load(EMISSIONS).select(*cols)
    restored = store.append(names.bronze, rows_not_in(delivered, store.read(names.bronze), cols))
    version = store.current(names.bronze)[0]
    if restored or store.meta(names.silver).get(BUILT_FROM) != version:
        rebuild_silver(store, names, emissions=True, meta={BUILT_FROM: version})
    version = store.current(names.silver)[0]
    if store.meta(GOLD).get(BUILT_FROM) != version:
        publish_gold(store, branches[VEHICLES], names, meta={BUILT_FROM: version})
    return restored


def _refreshed(spark: SparkSession, folder: str, name: str) -> tuple[Landing, TableStore]:
    """The tables that a daily run over all files leaves behind."""
    landing, store = Landing(spark, folder), TableStore(spark, fresh_path(spark, name))
    result = refresh(landing, store)
    for branch in (result.vehicles, result.emissions):
        if isinstance(branch, BaseException):
            raise branch
    return landing, store


def recall_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Gold after the first file of each dataset was taken back from the stored tables."""
    landing, store = _refreshed(spark, folder, "recall")
    first = landing.files().filter(F.col("dataset").isin(*BRANCHES)).groupBy("dataset").agg(F.min(F.struct("arrived_at", "file_id"))["file_id"])
    recall_files(landing, store, [file_id for _, file_id in first.collect()])
    return store.read("gold_vehicles_emissions", GOLD)


def restore_lost_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """Mean scores per make and year with the lost emission rows brought back, beside those published before."""
    landing, store = _refreshed(spark, folder, "restore-lost")
    before = store.read("gold_vehicles_emissions", GOLD).select("make", "year", *[F.col(c).alias(f"old_{c}") for c in SCORE_COLUMNS])
    restore_lost_rows(landing, store)
    after = store.read("gold_vehicles_emissions", GOLD).select("make", "year", *SCORE_COLUMNS)
    return after.join(before, ["make", "year"])
