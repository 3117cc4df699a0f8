"""Relational databases over JDBC: parallel reads split by id ranges, and table replacement.

Reads are split into ``partitions`` ranges of the id column, one task each; rows with a NULL id
fall in no range, so they are read by one extra predicate. Spark commits a JDBC write per
partition, so a failed write can leave part of the rows: all-or-nothing publishing holds only for
the parquet table store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def id_range_predicates(column: str, lower: int, upper: int, partitions: int) -> list[str]:
    """WHERE clauses splitting a table into ``partitions`` ranges of ``column`` plus its NULLs.

    The first range is open below and the last open above, so every non-NULL value falls in
    exactly one range whatever the bounds; the last clause reads the NULLs.
    """
    quoted = f'"{column}"'
    if partitions <= 1 or upper <= lower:
        return [f"{quoted} IS NOT NULL", f"{quoted} IS NULL"]
    step = max(1, -(-(upper - lower) // partitions))
    bounds = sorted({lower + i * step for i in range(1, partitions) if lower + i * step < upper})
    predicates = []
    prev = None
    for b in bounds:
        predicates.append(f"{quoted} < {b}" if prev is None else f"{quoted} >= {prev} AND {quoted} < {b}")
        prev = b
    predicates.append(f"{quoted} >= {prev}" if prev is not None else f"{quoted} IS NOT NULL")
    predicates.append(f"{quoted} IS NULL")
    return predicates


def read_by_id_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in parallel ranges of ``column`` (one task each) plus one task for NULLs."""
    predicates = id_range_predicates(column, lower, upper, partitions)
    return spark.read.jdbc(url, table, predicates=predicates, properties=dict(properties or {}))


def replace_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a database table with ``df`` (column names kept as they are, mixed case included)."""
    df.write.option("truncate", "false").jdbc(url, table, mode="overwrite", properties=dict(properties or {}))
