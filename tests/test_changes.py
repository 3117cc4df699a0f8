"""Gold kept current date by date equals gold built anew, and a date applied again changes nothing."""

from __future__ import annotations

import tempfile

from layercake.plans import changes, daily
from layercake.sources.landing import EMISSIONS, VEHICLES, Landing
from layercake.sources.tables import TableStore

from . import fixtures
from .compare import rows_equal


def test_every_date_leaves_gold_as_a_rebuild_would(spark):
    folder = fixtures.write_landing(spark, tempfile.mkdtemp() + "/landing")
    landing, names = Landing(spark, folder), {VEHICLES: daily.VEHICLE_TABLES, EMISSIONS: daily.EMISSION_TABLES}
    kept, built = (TableStore(spark, tempfile.mkdtemp(prefix="changes-")) for _ in range(2))
    for day in landing.load_dates():
        for dataset, tables in names.items():
            for store in (kept, built):
                daily.keep_up(landing, dataset, store, tables, max_loads=1)
        changes.apply_dates(kept, [day])
        daily.publish_gold(built)
        for table in ("gold_vehicles_agg", "gold_emissions_agg", "gold_vehicles_emissions"):
            got, want = ([tuple(r) for r in s.read(table, "gold").collect()] for s in (kept, built))
            assert rows_equal(got, want) is None, (day, table)
    version = kept.current("gold")[0]
    changes.apply_dates(kept, landing.load_dates())
    assert kept.current("gold")[0] == version


def test_the_loads_of_a_backlog_are_read_in_one_scan(spark):
    landing = Landing(spark, fixtures.write_landing(spark, tempfile.mkdtemp() + "/landing"))
    store, days = TableStore(spark, tempfile.mkdtemp(prefix="one-scan-")), landing.load_dates(VEHICLES)
    daily.keep_up(landing, VEHICLES, store, daily.VEHICLE_TABLES)
    rows = changes._loads(store, "silver_vehicles", days)
    assert len(days) > 1 and rows._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
