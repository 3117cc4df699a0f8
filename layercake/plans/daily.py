"""The daily run: incremental bronze loads, silver rebuilds or merges, and the gold publish.

A load is one dataset's files of one UTC arrival day. The first load creates bronze, and each
later load appends the rows whose key no earlier load brought. A daily run applies its one new
load; a backlog of several pending loads is applied in one job with the same result
(:func:`catch_up`). Progress is recorded in bronze's commit log together with the appended rows,
so a stopped run resumes with the first load not done, and a load is never applied twice or in
part. Silver is rebuilt from the finished bronze (or merged load by load), and gold is published
as one version of three tables once both branches have succeeded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.operators.keys import distinct_rows, first_load_rows, new_rows, rows_not_in, shares_a_key
from layercake.plans.layers import clean_emissions, gold_tables, silver_emissions, silver_vehicles, vehicle_score_means
from layercake.session import fresh_path
from layercake.sources.landing import EMISSIONS, LOAD_DATE, VEHICLES, Landing
from layercake.sources.tables import TableStore

DONE = "loads_done"
GOLD = "gold"


@dataclass
class LoadReport:
    """What one run of the bronze ingest did: rows appended per load date, loads skipped as done."""

    appended: dict[str, int] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Names:
    """Table names of one dataset's branch (parameters, so several pipelines can share a store).

    ``sources`` are bronze columns that tell where a row came from; silver leaves them out.
    """

    bronze: str
    silver: str
    sources: tuple[str, ...] = ()


VEHICLE_TABLES = Names("bronze_vehicles", "silver_vehicles")
EMISSION_TABLES = Names("bronze_emissions", "silver_emissions")


def apply_load(
    store: TableStore,
    table: str,
    rows: DataFrame,
    keys: Sequence[str],
    load: str,
    extra_meta: dict | None = None,
    known: DataFrame | None = None,
) -> int:
    """Apply one load to a bronze table: create it, or append the rows of keys no earlier load holds.

    Known keys are read from the parts of earlier loads only (a key-only scan), so re-applying
    a load's remaining files, or a load split over several runs, still keeps all rows of its new
    keys. ``known`` gives the keys of earlier loads where they are kept elsewhere. Returns the
    rows appended.
    """
    done = list(store.meta(table).get(DONE, []))
    if store.current(table) is None:
        n = store.create(table, rows, meta={DONE: [load], **(extra_meta or {})}, part_meta={"load": load})
        return n or 0
    if known is None:
        known = store.read(table, parts=lambda m: m.get("load", "") < load)
    delta = new_rows(rows, known, keys)
    meta = {DONE: sorted(set(done) | {load}), **(extra_meta or {})}
    return store.append(table, delta, meta=meta, part_meta={"load": load})


def apply_loads(
    store: TableStore,
    table: str,
    rows: DataFrame,
    keys: Sequence[str],
    loads: Sequence[date],
    extra_meta: dict | None = None,
    known: DataFrame | None = None,
) -> dict[str, int]:
    """Apply several loads in one job, with the same result as :func:`apply_load` on one after the other.

    ``rows`` tell their load in ``load_date``. No load that the table holds may lie between these
    (:func:`runs_of_loads`). The loads become visible together. Returns the rows appended per load.
    """
    if known is None and store.current(table) is not None:
        known = store.read(table, parts=lambda m: m.get("load", "") < min(loads).isoformat())
    # a load that nothing came before is kept whole
    kept = rows if known is None and len(loads) == 1 else first_load_rows(rows, list(keys), known=known)
    done = set(store.meta(table).get(DONE, [])) | {d.isoformat() for d in loads}
    return store.append_by_value(table, kept, LOAD_DATE, list(loads), meta={DONE: sorted(done), **(extra_meta or {})})


def runs_of_loads(store: TableStore, table: str, loads: Sequence[date]) -> list[list[date]]:
    """Ascending loads, parted wherever the table holds rows that are known to the later ones only."""
    cur = store.current(table)
    held = [] if cur is None else [p["meta"].get("load", "") for p in cur[1]["tables"][table]["parts"]]
    runs: list[list[date]] = []
    for day in loads:
        if runs and not any(runs[-1][-1].isoformat() <= h < day.isoformat() for h in held):
            runs[-1].append(day)
        else:
            runs.append([day])
    return runs


def apply_load_by_ledger(store: TableStore, table: str, ledger: str, rows: DataFrame, loads: Sequence[date]) -> dict[str, int]:
    """Apply loads as :func:`apply_loads` does, with the known ids taken from a ledger.

    The ledger is a table of its own with one row per id (NULL is one id) and ``first_load``, the
    load that first brought it, so a daily load reads no bronze rows. Bronze comes first: after a
    stop between the two, running the loads again leaves bronze as it is and adds the missing ids.
    Returns the rows appended to bronze per load.
    """
    exists = store.current(ledger) is not None
    appended = {}
    pending = [d for d in loads if d.isoformat() not in store.meta(table).get(DONE, [])]
    if pending:
        known = store.read(ledger).filter(F.col("first_load") < F.lit(min(pending))) if exists else None
        appended = apply_loads(store, table, rows.filter(F.col(LOAD_DATE).isin(pending)), ["id"], pending, known=known)
    ids = rows.groupBy("id").agg(F.min(LOAD_DATE).alias("first_load"))
    if exists:
        store.append(ledger, new_rows(ids, store.read(ledger), ["id"]))
    else:
        store.create(ledger, ids)
    return appended


def ingest(
    landing: Landing,
    dataset: str,
    store: TableStore,
    table: str,
    keys: Sequence[str] = ("id",),
    max_loads: int | None = None,
    one_job_backlog: bool = True,
) -> LoadReport:
    """Apply every load of a dataset not yet recorded as done, in ascending arrival day.

    ``max_loads`` bounds the loads applied by this run (a catch-up in steps); the next run
    resumes after the last load done. When the table exists and the run has several loads to apply (a
    backlog), they are applied by :func:`catch_up` in one job with the same result;
    ``one_job_backlog=False`` applies them one by one instead.
    """
    cols = landing.columns(dataset)
    done = set(store.meta(table).get(DONE, []))
    pending = [d for d in landing.load_dates(dataset) if d.isoformat() not in done]
    if one_job_backlog and len(pending[:max_loads]) > 1:
        report = LoadReport()
        if store.current(table) is None:
            report = ingest(landing, dataset, store, table, keys, max_loads=1)
        rest = catch_up(landing, dataset, store, table, keys, None if max_loads is None else max_loads - len(report.appended))
        report.appended.update(rest.appended)
        report.skipped = sorted(done)
        return report
    report = LoadReport()
    for day in landing.load_dates(dataset):
        load = day.isoformat()
        if load in done:
            report.skipped.append(load)
            continue
        if max_loads is not None and len(report.appended) >= max_loads:
            break
        report.appended[load] = apply_load(store, table, landing.rows_with_load(dataset, days=[day]).select(*cols), keys, load)
    return report


def catch_up(
    landing: Landing,
    dataset: str,
    store: TableStore,
    table: str,
    keys: Sequence[str] = ("id",),
    max_loads: int | None = None,
) -> LoadReport:
    """Apply every pending load in one Spark job, with the same result as applying them one by one.

    ``max_loads`` takes only so many of them, the earliest first.

    Among the pending loads, a row survives when its load is the first pending load holding its
    key; then rows whose key bronze already holds are dropped. The survivors are written in
    one go and committed together, with the loads recorded
    as done, so a backfill of many days costs one job and still never applies a load partly.
    """
    done = set(store.meta(table).get(DONE, []))
    pending = [d for d in landing.load_dates(dataset) if d.isoformat() not in done][:max_loads]
    report = LoadReport(skipped=sorted(done))
    if not pending:
        return report
    cols = landing.columns(dataset)
    rows = landing.rows_with_load(dataset, days=pending).select(*cols, LOAD_DATE)
    known = None if store.current(table) is None else store.read(table)
    counts = apply_loads(store, table, rows, keys, pending, known=known)
    report.appended = {k: counts[k] for k in sorted(counts)}
    return report


def rebuild_silver(store: TableStore, names: Names, emissions: bool, meta: dict | None = None) -> int:
    """Replace silver with the distinct bronze rows (and the emissions casts) as one new version."""
    distinct = distinct_rows(store.read(names.bronze).drop(*names.sources))
    return store.replace(names.silver, clean_emissions(distinct) if emissions else distinct, meta)


def merge_silver(store: TableStore, names: Names, delta: DataFrame, emissions: bool) -> int:
    """Add to silver the distinct rows of a load's appended bronze rows that silver lacks.

    Appended rows carry ids no earlier load brought, so silver usually holds none of them: a
    key-only probe of silver checks that, and then the rows are appended without reading silver
    further. Only when some id is already present (a load split over several runs) are the rows
    compared whole. A failed merge (a fractional score) commits nothing and leaves silver as it was.
    """
    rows = clean_emissions(distinct_rows(delta)) if emissions else distinct_rows(delta)
    if store.current(names.silver) is None:
        return store.create(names.silver, rows) or 0
    silver = store.read(names.silver)
    if not shares_a_key(delta, silver, ["id"]):
        return store.append(names.silver, rows)
    return store.append(names.silver, rows_not_in(rows, silver, rows.columns))


def run_branch(landing: Landing, dataset: str, store: TableStore, names: Names, keys: Sequence[str] = ("id",)) -> LoadReport:
    """One branch of the daily run: all pending bronze loads, then the silver rebuild."""
    report = ingest(landing, dataset, store, names.bronze, keys)
    rebuild_silver(store, names, emissions=dataset == EMISSIONS)
    return report


def add_silver_loads(store: TableStore, names: Names, emissions: bool) -> dict[str, int]:
    """Bring silver up to the loads that bronze holds; returns the rows added per load.

    All rows of an id are in the load that first brought it, so the distinct rows of a load are new to
    silver, and are compared before any conversion. The loads are recorded as done together with their
    rows: after a stop between the bronze and the silver step, the next call adds what is missing, and
    no load is added twice.
    """
    done = set(store.meta(names.silver).get(DONE, []))
    missing = [date.fromisoformat(x) for x in store.meta(names.bronze).get(DONE, []) if x not in done]
    if not missing:
        return {}
    loads = [day.isoformat() for day in missing]
    rows = distinct_rows(store.read(names.bronze, parts=lambda m: m.get("load") in loads, load_as=LOAD_DATE).drop(*names.sources))
    rows = clean_emissions(rows) if emissions else rows
    return store.append_by_value(names.silver, rows, LOAD_DATE, missing, meta={DONE: sorted(done | {d.isoformat() for d in missing})})


def keep_up(landing: Landing, dataset: str, store: TableStore, names: Names, max_loads: int | None = None, silver: bool = True) -> None:
    """Apply pending loads to bronze, then to silver, picking up wherever an earlier run stopped.

    ``max_loads`` bounds how many new loads this run takes on; ``silver=False`` leaves silver for the next run.
    """
    catch_up(landing, dataset, store, names.bronze, max_loads=max_loads)
    if silver:
        add_silver_loads(store, names, emissions=dataset == EMISSIONS)


def load_counts(store: TableStore, branches: Mapping[str, Names]) -> DataFrame:
    """Rows that every finished load added to bronze and silver, from the tables' own records of their loads."""
    rows = []
    for dataset, names in branches.items():
        added = []
        for table in (names.bronze, names.silver):
            parts = store.current(table)[1]["tables"][table]["parts"] if store.exists(table) else []
            added.append({p["meta"].get("load"): p["rows"] for p in parts})
        for load in store.meta(names.silver).get(DONE, []):
            rows.append((date.fromisoformat(load), dataset, *[a.get(load, 0) for a in added]))
    return store.spark.createDataFrame(rows, "load_date date, dataset string, bronze_rows long, silver_rows long")


def publish_gold(
    store: TableStore, vehicles: Names = VEHICLE_TABLES, emissions: Names = EMISSION_TABLES, meta: dict | None = None
) -> dict[str, int]:
    """Build the three gold tables from silver and publish them together.

    The means per vehicle are computed once, and both tables that need them read the result.
    """
    path = fresh_path(store.spark, "vehicle-means")
    vehicle_score_means(store.read(emissions.silver)).write.parquet(path)
    frames = gold_tables(store.read(vehicles.silver), store.spark.read.parquet(path))
    return store.replace_group(GOLD, frames, meta)


@dataclass
class RefreshResult:
    vehicles: LoadReport | BaseException
    emissions: LoadReport | BaseException
    gold: dict[str, int] | None


def refresh(
    landing: Landing,
    store: TableStore,
    vehicles: Names = VEHICLE_TABLES,
    emissions: Names = EMISSION_TABLES,
) -> RefreshResult:
    """The daily entry point: both branches independently (concurrently), then gold if both succeed.

    A failing branch neither stops nor undoes the other; gold keeps its previous version.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        futures = {
            VEHICLES: pool.submit(run_branch, landing, VEHICLES, store, vehicles),
            EMISSIONS: pool.submit(run_branch, landing, EMISSIONS, store, emissions),
        }
        outcome = {}
        for name, fut in futures.items():
            try:
                outcome[name] = fut.result()
            except Exception as e:
                outcome[name] = e
    ok = not any(isinstance(v, BaseException) for v in outcome.values())
    gold = publish_gold(store, vehicles, emissions) if ok else None
    return RefreshResult(outcome[VEHICLES], outcome[EMISSIONS], gold)


# -- queries: each runs the job into a fresh folder and returns what it stored ---------------------


def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, fresh_path(spark, name))


def _first_and_backlog(landing: Landing, dataset: str) -> list[list[date]]:
    """The first load, which creates the tables, and all later ones, which are merged into them."""
    days = landing.load_dates(dataset)
    return [part for part in (days[:1], days[1:]) if part]


def bronze_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle bronze after applying every load in order, first load of an id winning."""
    store = _store(spark, "bronze-vehicles")
    ingest(Landing(spark, folder), VEHICLES, store, VEHICLE_TABLES.bronze)
    return store.read(VEHICLE_TABLES.bronze)


def bronze_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """Emissions bronze after every load: all rows of ids no earlier load brought."""
    store = _store(spark, "bronze-emissions")
    ingest(Landing(spark, folder), EMISSIONS, store, EMISSION_TABLES.bronze)
    return store.read(EMISSION_TABLES.bronze)


def bronze_emissions_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Emissions bronze keyed on (id, efid, salesArea), so new records of a known vehicle are kept."""
    store = _store(spark, "bronze-emissions-composite")
    ingest(Landing(spark, folder), EMISSIONS, store, EMISSION_TABLES.bronze, keys=("id", "efid", "salesArea"))
    return store.read(EMISSION_TABLES.bronze)


def bronze_vehicle_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger of the vehicle ids in bronze and the load that first brought each: the first load, then its backlog."""
    landing = Landing(spark, folder)
    store = _store(spark, "bronze-vehicle-ids")
    for days in _first_and_backlog(landing, VEHICLES):
        part = landing.rows_with_load(VEHICLES, days=days).select(*landing.columns(VEHICLES), LOAD_DATE)
        apply_load_by_ledger(store, VEHICLE_TABLES.bronze, "bronze_vehicle_ids", part, days)
    return store.read("bronze_vehicle_ids")


def replaced_silver_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Silver vehicles rebuilt from all loads, stored as one new version and read back."""
    store = _store(spark, "silver-vehicles")
    store.replace(VEHICLE_TABLES.silver, silver_vehicles(Landing(spark, folder)))
    return store.read(VEHICLE_TABLES.silver)


def replaced_silver_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """Silver emissions rebuilt and stored as one new version; a fractional score stores nothing."""
    store = _store(spark, "silver-emissions")
    store.replace(EMISSION_TABLES.silver, silver_emissions(Landing(spark, folder)))
    return store.read(EMISSION_TABLES.silver)


def create_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze vehicles created from the first load; a second attempt leaves it unchanged."""
    landing = Landing(spark, folder)
    store = _store(spark, "create-if-absent")
    first = landing.load_dates(VEHICLES)[0]
    rows = landing.rows_with_load(VEHICLES, days=[first]).select(*landing.columns(VEHICLES))
    store.create(VEHICLE_TABLES.bronze, rows)
    store.create(VEHICLE_TABLES.bronze, rows)
    return store.read(VEHICLE_TABLES.bronze)


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze vehicles from the first load plus the second load's new-id rows, matched by name."""
    store = _store(spark, "append-rows")
    ingest(Landing(spark, folder), VEHICLES, store, VEHICLE_TABLES.bronze, max_loads=2)
    return store.read(VEHICLE_TABLES.bronze)


def replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """The file manifest stored over an earlier version of the table, read back after the replace."""
    landing = Landing(spark, folder)
    store = _store(spark, "replace-table")
    files = landing.files().drop(LOAD_DATE)
    store.replace("extract_files", files.filter(F.col("dataset") == VEHICLES).select("file_id", "dataset"))
    store.replace("extract_files", files)
    return store.read("extract_files")


def daily_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle bronze built by a backfill: the first load alone, then all later loads in one job."""
    landing = Landing(spark, folder)
    store = _store(spark, "catch-up")
    ingest(landing, VEHICLES, store, VEHICLE_TABLES.bronze, max_loads=1)
    catch_up(landing, VEHICLES, store, VEHICLE_TABLES.bronze)
    return store.read(VEHICLE_TABLES.bronze)


def vehicles_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles branch: every bronze load, then the silver rebuild; returns silver vehicles."""
    store = _store(spark, "vehicles-branch")
    run_branch(Landing(spark, folder), VEHICLES, store, VEHICLE_TABLES)
    return store.read(VEHICLE_TABLES.silver)


def emissions_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Emissions branch: every bronze load, then silver clean and replace; returns silver emissions."""
    store = _store(spark, "emissions-branch")
    run_branch(Landing(spark, folder), EMISSIONS, store, EMISSION_TABLES)
    return store.read(EMISSION_TABLES.silver)


def _stage_silver(spark: SparkSession, folder: str, store: TableStore) -> None:
    landing = Landing(spark, folder)
    store.replace(VEHICLE_TABLES.silver, silver_vehicles(landing))
    store.replace(EMISSION_TABLES.silver, silver_emissions(landing))


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Gold built from silver and published as one version; returns the combined make-year table."""
    store = _store(spark, "gold-refresh")
    _stage_silver(spark, folder, store)
    publish_gold(store)
    return store.read("gold_vehicles_emissions", GOLD)


def publish_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the three gold tables together and report each one's rows as read back."""
    store = _store(spark, "publish-tables")
    _stage_silver(spark, folder, store)
    publish_gold(store)
    counts = [
        store.read(t, GOLD).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t in ("gold_vehicles_agg", "gold_emissions_agg", "gold_vehicles_emissions")
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Both extracts through bronze and silver, then gold once both succeed; returns the gold table."""
    store = _store(spark, "full-refresh")
    result = refresh(Landing(spark, folder), store)
    for branch in (result.vehicles, result.emissions):
        if isinstance(branch, BaseException):
            raise branch
    return store.read("gold_vehicles_emissions", GOLD)


def ingest_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle bronze built by a run stopped after its first load and again midway, then resumed."""
    landing = Landing(spark, folder)
    store = _store(spark, "ingest-resume")
    total = len(landing.load_dates(VEHICLES))
    ingest(landing, VEHICLES, store, VEHICLE_TABLES.bronze, max_loads=1)
    ingest(landing, VEHICLES, store, VEHICLE_TABLES.bronze, max_loads=max(1, total // 2))
    ingest(landing, VEHICLES, store, VEHICLE_TABLES.bronze)
    return store.read(VEHICLE_TABLES.bronze)


def silver_run_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per load added to bronze and silver by runs that stop between the two steps, and midway."""
    landing = Landing(spark, folder)
    store = _store(spark, "silver-run-resume")
    branches = {VEHICLES: VEHICLE_TABLES, EMISSIONS: EMISSION_TABLES}
    for dataset, names in branches.items():
        keep_up(landing, dataset, store, names, max_loads=1, silver=False)
        keep_up(landing, dataset, store, names, max_loads=max(1, len(landing.load_dates(dataset)) // 2))
        keep_up(landing, dataset, store, names)
        keep_up(landing, dataset, store, names)
    return load_counts(store, branches)


def _incremental_silver(spark: SparkSession, folder: str, dataset: str, names: Names, name: str) -> DataFrame:
    landing = Landing(spark, folder)
    store = _store(spark, name)
    cols = landing.columns(dataset)
    for days in _first_and_backlog(landing, dataset):
        loads = apply_loads(store, names.bronze, landing.rows_with_load(dataset, days=days).select(*cols, LOAD_DATE), ["id"], days)
        delta = store.read(names.bronze, parts=lambda m, loads=loads: m.get("load") in loads)
        merge_silver(store, names, delta, emissions=dataset == EMISSIONS)
    return store.read(names.silver)


def silver_vehicles_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Silver vehicles maintained by merging the bronze rows that loads append."""
    return _incremental_silver(spark, folder, VEHICLES, VEHICLE_TABLES, "silver-vehicles-incremental")


def silver_emissions_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Silver emissions maintained by merging the bronze rows that loads append, with the casts."""
    return _incremental_silver(spark, folder, EMISSIONS, EMISSION_TABLES, "silver-emissions-incremental")
