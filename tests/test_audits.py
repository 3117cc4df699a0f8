"""Audits of vehicle rows on odd input: missing ids and texts, repeated rows, and values that differ in little."""

from __future__ import annotations

import tempfile

from layercake.plans import audits

from . import fixtures

SCHEMA = "file_id bigint, id bigint, make string, model string, year bigint, co2 bigint, barrels08 double, comb08 bigint, modifiedOn string"
OLD, NEW = "Wed Oct 01 00:00:00 EDT 2025", "Thu Oct 02 00:00:00 EDT 2025"


def _landing(spark, rows):
    """File 1 is the first load, file 2 the second."""
    folder = tempfile.mkdtemp(prefix="audits-") + "/landing"
    fixtures.write_landing(spark, folder)
    spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(f"{folder}/vehicle_extracts.parquet")
    return folder


def test_rejected_changes_of_odd_rows(spark):
    folder = _landing(spark, [
        (1, 1, "a", None, 2020, 5, 0.0, 9, OLD),
        (1, 2, "a", "", 2020, None, float("nan"), 9, None),
        (1, None, "a", "b", 2020, 5, 1.0, 9, OLD),
        (2, 1, "a", None, 2020, 5, -0.0, 9, OLD),  # equal to the first row
        (2, 1, None, "a", 2020, 5, 0.0, 9, OLD),  # the same text in another column
        (2, 1, "a", None, 2020, 5, 0.0, 9, NEW),
        (2, 1, "a", None, 2020, 5, 0.0, 9, NEW),  # repeats each count
        (2, 2, "a", "", 2020, None, float("nan"), 9, None),
        (2, 2, "a", None, 2020, None, None, 9, None),
        (2, 3, "c", "c", 2020, 5, 1.0, 9, OLD),  # a new vehicle
        (2, None, "z", "b", 2020, 5, 1.0, 9, NEW),
    ])
    got = [tuple(r) for r in audits.rejected_vehicle_changes(spark, folder).collect()]
    want = [(2, 1, OLD, 5, 0.0, 9), (2, 1, NEW, 5, 0.0, 9), (2, 1, NEW, 5, 0.0, 9), (2, 2, None, None, None, 9)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_current_values_of_odd_rows(spark):
    folder = _landing(spark, [
        (1, 1, "A", None, 2020, 100, 1.0, 9, OLD),
        (1, 2, "A", None, 2020, 300, 3.0, 9, NEW),
        (1, 4, None, None, 2023, 1, 1.0, 9, OLD),
        (1, None, "A", None, 2020, 50, 5.0, 9, None),
        (1, None, "A", None, 2020, 50, 5.0, 9, None),
        (2, 1, "A", None, 2020, 250, 4.0, 9, NEW),
        (2, 2, "A", None, 2020, 999, 9.0, 9, "?"),  # an unreadable date is the oldest
        (2, 3, "B", None, 2021, 10, None, 9, OLD),
        (2, 3, "B", None, 2021, 10, None, 9, OLD),
        (2, 3, "B", None, 2021, 20, 4.0, 9, OLD),
        (2, 4, "D", None, 2023, 7, float("nan"), 9, NEW),
        (2, None, "C", None, 2022, 8, 8.0, 9, NEW),
    ])
    got = {tuple(r) for r in audits.gold_against_current(spark, folder).collect()}
    assert got == {("A", 2020, 150.0, 200.0, 3.0, 4.0), ("B", 2021, 15.0, 15.0, 4.0, 4.0), ("D", 2023, None, 7.0, None, None)}
