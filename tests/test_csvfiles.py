"""CSV files on disk read into lines and typed rows agree with the stored-lines parser."""

from __future__ import annotations

import os
import tempfile

from layercake.sources import csvfiles
from layercake.sources.landing import Landing

from .compare import rows_equal


def _write_inbox(spark, folder: str, target: str) -> None:
    """Write the stored inbox lines back out as CSV files (one per file name)."""
    by_file: dict[str, list] = {}
    for r in Landing(spark, folder).lines().collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    for name, lines in by_file.items():
        path = os.path.join(target, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(t for _, t in sorted(lines)) + "\n")


def _without_bom(rows):
    """The text reader may drop a leading byte-order mark; the CSV parser ignores it either way."""
    return [(f, n, t.lstrip("\ufeff") if n == 1 else t) for f, n, t in (tuple(r) for r in rows)]


def test_line_numbers_across_many_splits(spark, medium):
    target = tempfile.mkdtemp(prefix="csvsplits-")
    _write_inbox(spark, medium, target)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        lines = csvfiles.file_lines(spark, f"{target}/inbox/*/*.csv", name_from=target)
        got = _without_bom(lines.collect())
        blocks = (
            spark.read.text(f"{target}/inbox/*/*.csv")
            .select("_metadata.file_path", "_metadata.file_block_start")
            .distinct()
            .count()
        )
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = _without_bom(Landing(spark, medium).lines().select("file_name", "line_no", "line").collect())
    assert blocks > 10
    assert rows_equal(got, want) is None
