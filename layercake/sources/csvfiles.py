"""CSV files on storage, read into the inbox's line table or straight into typed rows.

:func:`file_lines` turns delivered CSV files into (file_name, line_no, line) rows, the input of
:mod:`layercake.sources.inbox`, so header drift, quoted line breaks and quarantine work the same on
files as on stored lines.

:func:`read_csv` is the direct path for files that share one header: Spark's CSV reader with every
column read as text, then the usual missing-value spellings turned into NULL (Spark's reader takes
one ``nullValue`` only) and the columns typed with the same rules as the inbox scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.functions import csvtext
from layercake.sources.inbox import typed


def file_lines(spark: SparkSession, path: str, name_from: str | None = None) -> DataFrame:
    """One row per physical line of the CSV files at ``path`` (a file, folder or glob).

    ``file_name`` is the file's path, relative to ``name_from`` when given; ``line_no`` counts
    from 1, and the line excludes its ``\\n`` (a carriage return before it is kept for the parser; a
    leading byte-order mark may be dropped by the reader, which the parser ignores either way).
    Files are read in byte-range splits like any text input, so no task holds a whole file:
    lines are numbered within their split, and each split is offset by the line counts of the
    earlier splits of its file (one row per split).
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("seq"),
            F.col("value").alias("line"),
        )
    )
    if name_from is not None:
        raw = raw.withColumn("file_name", F.substring_index("file_name", name_from.rstrip("/") + "/", -1))
    numbered = raw.withColumn("pos", F.row_number().over(Window.partitionBy("file_name", "block").orderBy("seq")))
    blocks = numbered.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return numbered.join(offsets, ["file_name", "block"]).select(
        "file_name", (F.col("before") + F.col("pos")).cast("bigint").alias("line_no"), "line"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    fields: Mapping[str, str],
    multi_line: bool = False,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Typed rows of CSV files sharing one header, columns matched by name.

    Every field is read as text (no inference: one ``NA`` would turn a numeric column into text),
    missing-value spellings become NULL and each column gets its type from ``fields`` (bigint,
    double, boolean or string); a column absent from the header is NULL. Doubled quotes escape a
    quote. ``multi_line`` allows quoted line breaks, at the price of one task per file.
    ``FAILFAST`` makes a record with too many or too few fields an error.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", mode)
        .option("inferSchema", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .csv(path)
    )
    have = set(raw.columns)
    cols = []
    for c, kind in fields.items():
        value = csvtext.missing_to_null(F.col(f"`{c}`")) if c in have else F.lit(None).cast("string")
        cols.append(typed(value, kind).alias(c))
    return raw.select(*cols)
