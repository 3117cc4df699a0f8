"""Exact and approximate percentiles per group without collecting a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Per group: ``n`` and, for each name -> X, the smallest value v with at least X% of values <= v.

    The values are first counted per (group, value), which collapses repeats before any shuffle;
    a running count over each group's distinct values then finds the rank ceil(X*n/100) with
    integer arithmetic. Only distinct values of a group meet in one task, never all its rows.
    """
    hist = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.withColumn("__cum", F.sum("__c").over(w)).withColumn(
        "__n", F.sum("__c").over(Window.partitionBy(*keys))
    )
    aggs = [F.first("__n").alias("n")]
    for name, pct in percents.items():
        target = F.floor((F.col("__n") * F.lit(pct) + F.lit(99)) / F.lit(100))
        aggs.append(F.min(F.when(F.col("__cum") >= target, F.col(value))).alias(name))
    return ranked.groupBy(*keys).agg(*aggs)


def approx_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, percents: dict[str, int], accuracy: int = 10_000
) -> DataFrame:
    """Per group: exact ``n`` and approximate percentiles (rank error about n/accuracy).

    ``percentile_approx`` keeps a mergeable quantile summary per group, built map-side and merged
    after the shuffle, so memory per group is bounded by ``accuracy``; results are input values.
    """
    fractions = [p / 100 for p in percents.values()]
    est = F.percentile_approx(value, fractions, accuracy)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), est.alias("__p"))
    return out.select(
        *keys, "n", *[F.col("__p")[i].alias(name) for i, name in enumerate(percents)]
    )
