"""Vehicles linked through shared engine families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.operators.graph import bipartite_components
from layercake.plans.layers import silver_emissions
from layercake.sources.landing import Landing


def engine_family_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle id with the smallest id and the size of its engine-family component."""
    e = silver_emissions(Landing(spark, folder)).filter(F.col("id").isNotNull() & F.col("efid").isNotNull())
    groups = bipartite_components(e.select("id", "efid"), "id", "efid")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("id", "group_id", "group_size")
