"""A hand-made two-load landing folder (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

DAY1 = dt.datetime(2025, 10, 1, 6, 0, tzinfo=dt.timezone.utc)
DAY2 = dt.datetime(2025, 10, 2, 23, 30, tzinfo=dt.timezone.utc)

FILES = [
    (1, "vehicles", "landing/vehicles/v1.csv", dt.date(2025, 10, 1), DAY1, 9, 100),
    (2, "vehicles", "landing/vehicles/v2.csv", dt.date(2025, 10, 2), DAY2, 5, 100),
    (3, "emissions", "landing/emissions/e1.csv", dt.date(2025, 10, 1), DAY1, 9, 100),
    (4, "emissions", "landing/emissions/e2.csv", dt.date(2025, 10, 2), DAY2, None, 100),
]
FILES_SCHEMA = (
    "file_id bigint, dataset string, file_name string, extract_date date, arrived_at timestamp, "
    "declared_rows bigint, n_bytes bigint"
)

VEHICLES = [
    (1, 1, "Acme", 2020, 300, 10.0),
    (1, 1, "Acme", 2020, 300, 10.0),
    (1, 2, "Acme", 2020, -1, 20.0),
    (1, 3, "Acme", 2020, None, 30.0),
    (1, 4, "Bolt", 2021, 0, 0.5),
    (1, 5, None, 2021, 200, 8.0),
    (1, 6, "Core", 2019, 400, 16.0),
    (1, 6, "Core", 2019, 500, 18.0),
    (1, None, "Core", 2019, 600, 20.0),
    (2, 1, "Acme", 2020, 999, 99.0),
    (2, 7, "Bolt", 2021, 100, 1.5),
    (2, 7, "Bolt", 2021, 100, 1.5),
    (2, None, "Dart", 2022, 1, 1.0),
    (2, 8, "Dart", 2022, 250, 9.0),
]
VEHICLES_SCHEMA = "file_id bigint, id bigint, make string, year bigint, co2 bigint, barrels08 double"

EMISSIONS = [
    (3, "E1", 1, 3, 2.0, -1.0, -1, "B5", "Bin 5"),
    (3, "E1", 1, 3, 2.0, -1.0, -1, "B5", "Bin 5"),
    (3, "E1", 1, 7, 4.0, None, 1, "U2", 'ULEV "II", late'),
    (3, "E2", 2, 3, 9.0, None, 2, None, None),
    (3, "E4", 4, 3, 10.0, 8.0, 2, "Z", "ZEV"),
    (3, "E5", 5, 3, 5.0, None, None, "B5", "Bin 5"),
    (3, "E6", 6, 3, 1.0, 3.0, -1, "B8", "Bin 8"),
    (3, "E9", 99, 3, 7.0, None, 1, "B5", "Bin 5"),
    (3, "E0", None, 3, 6.0, 6.0, 1, "B5", "Bin 5"),
    (4, "E8", 1, 9, 10.0, 10.0, 2, "Z", "ZEV"),
    (4, "E7", 7, 3, 6.0, 4.0, 1, "B5", "Bin 5"),
    (4, "E7", 7, 7, 7.0, None, 1, "U2", "ULEV"),
]
EMISSIONS_SCHEMA = (
    "file_id bigint, efid string, id bigint, salesArea bigint, score double, scoreAlt double, "
    "smartwayScore bigint, standard string, stdText string"
)

GOLD_EMISSIONS = {
    1: (3.0, -1.0, 0.0), 2: (9.0, None, 2.0), 4: (10.0, 8.0, 2.0), 5: (5.0, None, None),
    6: (1.0, 3.0, -1.0), 7: (6.5, 4.0, 1.0), 99: (7.0, None, 1.0),
}
GOLD_COMBINED = {
    ("Acme", 2020): (149.5, 20.0, 6.0, -1.0, 1.0),
    ("Bolt", 2021): (50.0, 1.0, 8.25, 6.0, 1.5),
    ("Core", 2019): (500.0, 18.0, 1.0, 3.0, -1.0),
    ("Dart", 2022): (250.0, 9.0, None, None, None),
}


def write_landing(spark: SparkSession, folder: str, vehicles=VEHICLES, emissions=EMISSIONS) -> str:
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(FILES, FILES_SCHEMA).write.parquet(f"{folder}/extract_files.parquet")
    spark.createDataFrame(vehicles, VEHICLES_SCHEMA).write.parquet(f"{folder}/vehicle_extracts.parquet")
    spark.createDataFrame(emissions, EMISSIONS_SCHEMA).write.parquet(f"{folder}/emission_extracts.parquet")
    return folder
