"""Grouped means with the gold layer's rules, and the left enrichment join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.functions.casts import skip_nan


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any group key (an empty or blank text is a value and stays)."""
    return df.dropna(how="any", subset=list(keys))


def mean_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str], ordered: bool = False) -> DataFrame:
    """Mean of each measure per group of non-NULL keys.

    Means skip NULL and NaN values column by column, are NULL when a group has no value, count
    -1 like any other number and are not rounded. Spark aggregates partially before the shuffle,
    so a hot group costs one row per map task. ``ordered`` sorts by the keys for presentation.
    """
    out = drop_null_keys(df, keys).groupBy(*keys).agg(*[F.avg(skip_nan(m)).alias(m) for m in measures])
    return out.orderBy(*keys) if ordered else out


def enrich(parent: DataFrame, child_means: DataFrame, on: str = "id") -> DataFrame:
    """Left equi-join adding the child's per-key columns to every parent row.

    ``child_means`` must be unique on ``on``, so the row count of ``parent`` is kept; parent rows
    with a NULL key or without a match get NULLs. Both sides grow with the data, so no broadcast
    is forced; the planner broadcasts the child only when its measured size allows.
    """
    return parent.join(child_means, on, "left")
