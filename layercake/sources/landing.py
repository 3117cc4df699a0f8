"""The landing zone: delivered extract files, their parsed rows, and the daily loads they form.

A *load* is every file of one dataset whose ``arrived_at`` falls on one UTC calendar day; loads
apply in ascending day. The file manifest (``extract_files``) is one row per delivered file, so
it stays small next to the rows. Attaching the load day to each row is a join with the manifest;
the manifest side is counted first and broadcast only when its rows times their width fit
``BROADCAST_LIMIT_BYTES``, so the extract rows are never shuffled for it. Beyond the limit the
join is an ordinary shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions.casts import utc_date

VEHICLES = "vehicles"
EMISSIONS = "emissions"

#: extract table of each dataset, as named in the landing folder
EXTRACT_TABLES = {VEHICLES: "vehicle_extracts", EMISSIONS: "emission_extracts"}
FILES_TABLE = "extract_files"
LINES_TABLE = "extract_lines"

#: the eight emissions columns, in delivery order
EMISSION_COLUMNS = ["efid", "id", "salesArea", "score", "scoreAlt", "smartwayScore", "standard", "stdText"]
#: the emission scores the silver layer turns into whole numbers
SCORE_COLUMNS = ["score", "scoreAlt", "smartwayScore"]
#: the vehicle measures the gold layer averages
VEHICLE_MEASURES = ["co2", "barrels08"]

LOAD_DATE = "load_date"

#: largest manifest projection broadcast to every executor (bytes, as rows x estimated row width)
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024
#: generous width of one broadcast manifest row (file_id, load date, arrival time, hash overhead)
MANIFEST_ROW_BYTES = 64


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table ``<folder>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


@dataclass(frozen=True)
class Landing:
    """Handle on a landing folder holding the manifest, the extract tables and the raw lines.

    Each table is opened once per handle (listing files and reading the parquet footers), and
    every plan built from the handle reuses that scan definition. ``by_extract_date`` forms loads by
    the day the provider cut a file, whenever it landed. Files in ``recalled`` count as never delivered.
    """

    spark: SparkSession
    folder: str
    by_extract_date: bool = False
    recalled: tuple[int, ...] = ()
    _tables: dict = field(default_factory=dict, compare=False, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.folder, name)
        return self._tables[name]

    def files(self, dataset: str | None = None) -> DataFrame:
        """The manifest with each file's load date; one dataset's files when ``dataset`` is given."""
        f = self.table(FILES_TABLE)
        if dataset is not None:
            f = f.filter(F.col("dataset") == dataset)
        if self.recalled:
            f = f.filter(~F.col("file_id").isin(*self.recalled))
        return f.withColumn(LOAD_DATE, F.col("extract_date") if self.by_extract_date else utc_date("arrived_at"))

    def extracts(self, dataset: str) -> DataFrame:
        """The parsed rows of a dataset's files, as stored (``file_id`` plus the provider columns)."""
        return self.table(EXTRACT_TABLES[dataset])

    def columns(self, dataset: str) -> list[str]:
        """The provider's columns of a dataset, in stored order, without ``file_id``."""
        return [c for c in self.extracts(dataset).columns if c != "file_id"]

    def manifest_rows(self, dataset: str | None = None) -> int:
        """Number of delivered files of a dataset (counted once per handle)."""
        key = f"__count_{dataset}"
        if key not in self._tables:
            self._tables[key] = self.files(dataset).count()
        return self._tables[key]

    def rows_with_load(self, dataset: str, extra: tuple[str, ...] = (), days: Sequence[date] | None = None) -> DataFrame:
        """Each extract row with ``file_id`` and the load date of the file it came in.

        Rows of a file missing from the manifest belong to no load and are left out. The
        manifest side is broadcast when its checked size fits the limit. With ``days``, only rows of
        these loads: the range of their file ids is pushed into the scan, so extracts stored in
        delivery order are read for these loads only.
        """
        files, rows = self.files(dataset).select("file_id", LOAD_DATE, *extra), self.extracts(dataset)
        if days is not None:
            ids = [self.loads(dataset)[d] for d in days]
            rows = rows.filter(F.col("file_id").between(min((i[0] for i in ids), default=0), max((i[1] for i in ids), default=-1)))
            files = files.filter(F.col(LOAD_DATE).isin(*days))
        if self.manifest_rows(dataset) * MANIFEST_ROW_BYTES <= BROADCAST_LIMIT_BYTES:
            files = F.broadcast(files)
        return rows.join(files, "file_id", "inner")

    def lines(self) -> DataFrame:
        """Raw CSV lines of the inbox (file_name, line_no, line)."""
        return self.table(LINES_TABLE)

    def loads(self, dataset: str | None = None) -> dict[date, tuple[int, int]]:
        """Smallest and greatest file id of every load, in ascending order of days (one per day, so a short list)."""
        key = f"__loads_{dataset}"
        if key not in self._tables:
            ends = self.files(dataset).groupBy(LOAD_DATE).agg(F.min("file_id"), F.max("file_id")).orderBy(LOAD_DATE)
            self._tables[key] = {day: (low, high) for day, low, high in ends.collect()}
        return self._tables[key]

    def load_dates(self, dataset: str | None = None) -> list[date]:
        """The distinct load dates in ascending order."""
        return list(self.loads(dataset))
