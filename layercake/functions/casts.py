"""Casts with the semantics the silver layer needs, built from Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def skip_nan(c: Column | str) -> Column:
    """NaN becomes NULL, so that means skip it instead of turning into NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def to_nullable_int(c: Column | str, name: str = "value") -> Column:
    """Lossless cast to BIGINT: 7.0 gives 7, NULL and NaN give NULL, anything else fails the job.

    Spark's own ``cast`` truncates 7.5 to 7 even in ANSI mode, so the fraction check is explicit.
    The error is raised inside the task, so a write that uses this column never commits.
    """
    c = F.col(c) if isinstance(c, str) else c
    d = c.cast("double")
    return (
        F.when(d.isNull() | F.isnan(d), F.lit(None).cast("bigint"))
        .when(
            (d != F.floor(d)) | (F.abs(d) > F.lit(9.2e18)),
            F.raise_error(F.concat(F.lit(f"{name} is not a whole number: "), d.cast("string"))),
        )
        .otherwise(d.cast("bigint"))
    )


def to_text(c: Column | str, null_text: str | None = "None") -> Column:
    """Cast to text; a missing value becomes ``null_text`` (the word None by default)."""
    c = F.col(c) if isinstance(c, str) else c
    s = c.cast("string")
    return s if null_text is None else F.coalesce(s, F.lit(null_text))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def text_date(c: Column | str) -> Column:
    """Calendar date of texts like 'Tue Oct 07 00:00:00 EDT 2025' (month, day and year; zone ignored)."""
    c = F.col(c) if isinstance(c, str) else c
    parts = F.split(F.trim(c), r"\s+")
    return F.try_to_date(
        F.concat_ws(" ", F.try_element_at(parts, F.lit(2)), F.try_element_at(parts, F.lit(3)),
                    F.try_element_at(parts, F.lit(-1))),
        "MMM dd yyyy",
    )
