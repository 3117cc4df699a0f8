"""Stored layer tables with all-or-nothing replace, append and multi-table publish.

Spark's ``mode("overwrite")`` deletes the old files before the new ones exist, so a failed job
leaves no table at all, and the default catalog has no transactions. Tables here are parquet
*parts* named by a commit log instead:

    <root>/<group>/_log/00000000000000000007.json   one file per version
    <root>/<group>/<table>/part-<uuid>/              parquet written by Spark

A version's log file lists, per table, the parts that make it up, its schema and free-form
metadata (load dates, row counts). Writers write new parts first, then the next log file under
another name, and rename it unless that version exists, the single step that makes it visible; readers take the
newest log file. A failed write never reaches the log, so readers keep the previous version, and
two writers racing for one version number cannot both win. A group holding several tables (the
gold layer) publishes them in one log file, so they change together.

All file access goes through Hadoop's FileSystem API, so the store works on HDFS and object
stores as well as on local disk.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from functools import reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from layercake.operators.align import SchemaMismatch, align_to_schema


#: column of a part shared by several loads that tells the load of each row
LOAD = "__load"


class ConcurrentCommit(RuntimeError):
    """Another writer committed the same version first."""


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()
        self._io = jvm.org.apache.commons.io.IOUtils

    # -- file system helpers -------------------------------------------------------------------

    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def _log_dir(self, group: str) -> str:
        return f"{self.root}/{group}/_log"

    def _versions(self, group: str) -> list[int]:
        fs, p = self._fs(self._log_dir(group))
        if not fs.exists(p):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p)]
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def _read_log(self, group: str, version: int) -> dict:
        fs, p = self._fs(f"{self._log_dir(group)}/{version:020d}.json")
        stream = fs.open(p)
        try:
            return json.loads(self._io.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _write_log(self, group: str, version: int, entry: dict) -> None:
        """Publish a version: the log is written under another name and renamed once complete.

        A writer that stops half-way leaves a file that no reader looks at.
        """
        final = f"{self._log_dir(group)}/{version:020d}.json"
        draft = f"{self._log_dir(group)}/_{version:020d}-{uuid.uuid4().hex}.draft"
        fs, source = self._fs(draft)
        out = fs.create(source, False)
        try:
            out.write(bytearray(json.dumps(entry, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        self._publish(source, self._fs(final)[1], f"{group} version {version}")

    def _publish(self, source, target, name: str) -> None:
        jvm = self.spark._jvm
        mode = jvm.org.apache.hadoop.fs.Options.Rename
        modes = self.spark.sparkContext._gateway.new_array(mode, 1)
        modes[0] = mode.valueOf("NONE")  # never replaces a file
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.getFileSystem(self._conf).getUri(), self._conf)
        try:
            files.rename(source, target, modes)
        except Py4JJavaError as e:
            if "FileAlreadyExistsException" not in e.java_exception.getClass().getName():
                raise
            files.delete(source, False)
            raise ConcurrentCommit(f"{name} already committed") from e

    def _delete(self, path: str) -> None:
        fs, p = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)

    # -- reading -------------------------------------------------------------------------------

    def current(self, group: str) -> tuple[int, dict] | None:
        """(version, log entry) of the newest version of a group, or None when it has none."""
        versions = self._versions(group)
        if not versions:
            return None
        return versions[-1], self._read_log(group, versions[-1])

    def exists(self, table: str, group: str | None = None) -> bool:
        cur = self.current(group or table)
        return cur is not None and table in cur[1]["tables"]

    def meta(self, group: str) -> dict:
        """Metadata of the newest version of a group ({} when there is none)."""
        cur = self.current(group)
        return {} if cur is None else cur[1].get("meta", {})

    def read(
        self,
        table: str,
        group: str | None = None,
        parts: Callable[[Mapping[str, Any]], bool] | None = None,
        load_as: str | None = None,
    ) -> DataFrame:
        """The table as of the newest version; ``parts`` keeps only parts whose metadata it accepts.

        ``load_as`` names a date column to add: the load that brought the row.
        """
        cur = self.current(group or table)
        if cur is None or table not in cur[1]["tables"]:
            raise FileNotFoundError(f"no committed version of {table} under {self.root}")
        entry = cur[1]["tables"][table]
        schema = StructType.fromJson(entry["schema"])
        chosen = [p for p in entry["parts"] if parts is None or parts(p.get("meta", {}))]
        added = [] if load_as is None else [F.col(LOAD).cast("date").alias(load_as)]
        # partition folders are read back as trailing columns; restore the stored order
        columns = [F.col(f"`{c}`") for c in schema.fieldNames()] + added
        with_load = StructType(schema.fields + [StructField(LOAD, StringType())])
        whole, frames = [], []
        for name in dict.fromkeys(p["name"] for p in chosen):
            path = f"{self.root}/{group or table}/{table}/{name}"
            loads = [p.get("meta", {}).get("load") for p in chosen if p["name"] == name]
            shared = any(p.get("shared") for p in chosen if p["name"] == name)
            if shared and (added or len(loads) < sum(p["name"] == name for p in entry["parts"])):
                frames.append(self.spark.read.schema(with_load).parquet(path).filter(F.col(LOAD).isin(loads)).select(*columns))
            elif added:
                frames.append(self.spark.read.schema(schema).parquet(path).withColumn(LOAD, F.lit(loads[0])).select(*columns))
            else:
                whole.append(path)
        if whole:
            frames.insert(0, self.spark.read.schema(schema).parquet(*whole).select(*columns))
        return reduce(DataFrame.unionByName, frames) if frames else self.spark.createDataFrame([], with_load).select(*columns)

    # -- writing -------------------------------------------------------------------------------

    def _write_part(self, group: str, table: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> tuple[str, int]:
        """Write ``df`` as a new part; return its name and row count. Nothing is left on failure."""
        name = f"part-{uuid.uuid4().hex}"
        path = f"{self.root}/{group}/{table}/{name}"
        obs = Observation(f"rows_{name}")
        try:
            df.observe(obs, F.count(F.lit(1)).alias("rows")).write.partitionBy(*partition_by).parquet(path)
        except BaseException:
            self._delete(path)
            raise
        return name, int(obs.get["rows"])

    def _commit(self, group: str, base: tuple[int, dict] | None, tables: dict, meta: dict) -> int:
        version = 0 if base is None else base[0] + 1
        merged = {} if base is None else dict(base[1]["tables"])
        merged.update(tables)
        self._write_log(group, version, {"tables": merged, "meta": meta})
        return version

    def replace_group(
        self,
        group: str,
        frames: Mapping[str, DataFrame],
        meta: dict | None = None,
        partition_by: Mapping[str, tuple[str, ...]] | None = None,
    ) -> dict[str, int]:
        """Replace several tables of a group together: all become visible in one step, or none.

        ``partition_by`` names, per table, columns whose values become folders of the part (one
        folder per value, for example one snapshot per day). Returns the rows written per table.
        """
        base = self.current(group)
        written, counts = {}, {}
        try:
            for table, df in frames.items():
                name, n = self._write_part(group, table, df, tuple((partition_by or {}).get(table, ())))
                written[table] = {"parts": [{"name": name, "rows": n, "meta": {}}], "schema": df.schema.jsonValue()}
                counts[table] = n
            self._commit(group, base, written, dict(meta or {}, rows=counts))
        except BaseException:
            for table, entry in written.items():
                for p in entry["parts"]:
                    self._delete(f"{self.root}/{group}/{table}/{p['name']}")
            raise
        return counts

    def replace(self, table: str, df: DataFrame, meta: dict | None = None, partition_by: tuple[str, ...] = ()) -> int:
        """Replace a table's rows and schema; readers see the old or the new version, never a mix."""
        return self.replace_group(table, {table: df}, meta, {table: partition_by})[table]

    def create(self, table: str, df: DataFrame, meta: dict | None = None, part_meta: dict | None = None) -> int | None:
        """Create the table from ``df`` when it has no version yet; return rows written, else None."""
        if self.current(table) is not None:
            return None
        name, n = self._write_part(table, table, df)
        entry = {"parts": [{"name": name, "rows": n, "meta": part_meta or {}}], "schema": df.schema.jsonValue()}
        try:
            self._commit(table, None, {table: entry}, meta or {})
        except BaseException:
            self._delete(f"{self.root}/{table}/{table}/{name}")
            raise
        return n

    def schema(self, table: str, group: str | None = None) -> StructType:
        cur = self.current(group or table)
        if cur is None or table not in cur[1]["tables"]:
            raise FileNotFoundError(f"no committed version of {table} under {self.root}")
        return StructType.fromJson(cur[1]["tables"][table]["schema"])

    def append(self, table: str, df: DataFrame, meta: dict | None = None, part_meta: dict | None = None) -> int:
        """Append rows matched to the stored columns by name; return the number appended.

        A missing column is NULL-filled; an extra column or a value that does not fit its stored
        type fails before anything is committed. An empty delta writes and commits no part, but
        ``meta`` (progress such as the last load applied) is still recorded.
        """
        base = self.current(table)
        if base is None:
            raise FileNotFoundError(f"no committed version of {table} under {self.root}")
        stored = StructType.fromJson(base[1]["tables"][table]["schema"])
        try:
            aligned = align_to_schema(df, stored)
        except SchemaMismatch:
            if not df.isEmpty():
                raise
            if meta:  # an empty delta never reaches the table, so its columns cannot fail it
                self._commit(table, base, {}, dict(base[1].get("meta", {}), **meta))
            return 0
        name, n = self._write_part(table, table, aligned)
        entry = dict(base[1]["tables"][table])
        if n == 0:
            self._delete(f"{self.root}/{table}/{table}/{name}")
            if meta:
                self._commit(table, base, {}, dict(base[1].get("meta", {}), **meta))
            return 0
        entry["parts"] = entry["parts"] + [{"name": name, "rows": n, "meta": part_meta or {}}]
        try:
            self._commit(table, base, {table: entry}, dict(base[1].get("meta", {}), **(meta or {})))
        except BaseException:
            self._delete(f"{self.root}/{table}/{table}/{name}")
            raise
        return n

    def append_by_value(
        self, table: str, df: DataFrame, column: str, values: list, meta: dict | None = None, schema: StructType | None = None
    ) -> dict[str, int]:
        """Append ``df`` with one entry per value of ``column`` (dropped from the rows), in one write and one commit.

        ``values`` lists the loads in order (a bounded list: days or file names); each entry's
        metadata records its load as text. The loads share one part, whose rows tell their load in a
        column of their own, so rows are written where they are instead of being sorted and
        shuffled by load. The rows per load are counted from the written files. Creates the
        table when it does not exist (with ``schema``, or the rows' own); columns that only ``schema``
        has join a stored table and are NULL in its earlier rows. Returns the rows written per value;
        values without rows get no entry.
        """
        base = self.current(table)
        stored = schema if base is None else StructType.fromJson(base[1]["tables"][table]["schema"])
        if base is not None and schema is not None:
            stored = StructType(stored.fields + [f for f in schema.fields if f.name not in stored.fieldNames()])
        aligned = align_to_schema(df, stored, keep=(column,)) if stored is not None else df
        stored = aligned.drop(column).schema
        labels = [v.isoformat() if hasattr(v, "isoformat") else str(v) for v in values]
        out = aligned.filter(F.col(column).isin(values)).withColumn(LOAD, F.col(column).cast("string")).drop(column)
        name = f"part-{uuid.uuid4().hex}"
        path = f"{self.root}/{table}/{table}/{name}"
        try:
            out.write.parquet(path)
            loads = self.spark.read.schema(StructType([StructField(LOAD, StringType())])).parquet(path)
            written = {r[LOAD]: r["count"] for r in loads.groupBy(LOAD).count().collect()}
        except BaseException:
            self._delete(path)
            raise
        counts = {label: int(written.get(label, 0)) for label in labels}
        parts = [] if base is None else list(base[1]["tables"][table]["parts"])
        parts += [{"name": name, "rows": n, "meta": {"load": label}, "shared": True} for label, n in counts.items() if n]
        entry = {"parts": parts, "schema": stored.jsonValue()}
        try:
            self._commit(table, base, {table: entry}, dict({} if base is None else base[1].get("meta", {}), **(meta or {})))
        except BaseException:
            self._delete(path)
            raise
        return counts

    def compact(self, table: str) -> int:
        """Rewrite a table's many parts as one, keeping its metadata (such as the loads done).

        The compacted part carries no load tag, which reads as "earlier than any load", so later
        loads still see its keys as known. Readers switch to the compacted version in one step.
        """
        cur = self.current(table)
        if cur is None:
            raise FileNotFoundError(f"no committed version of {table} under {self.root}")
        meta = {k: v for k, v in cur[1].get("meta", {}).items() if k != "rows"}
        return self.replace(table, self.read(table), meta=meta)

    def record(self, table: str, meta: dict) -> None:
        """Commit metadata only (for example a load that added no rows) as a new version."""
        base = self.current(table)
        self._commit(table, base, {}, dict({} if base is None else base[1].get("meta", {}), **meta))
