"""Key-based row selection: first-load-wins and new-rows-by-key, with NULL keys matching NULL keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake.session import fresh_path

#: most keys or hashes that are sent to every task instead of shuffling the rows they are looked up in
SENT_KEYS = 4_000_000


def null_safe_match(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """Join condition equating each (left, right) column pair with NULL equal to NULL.

    Spark plans ``<=>`` keys as ordinary hash/sort-merge join keys, so this stays an equi-join.
    """
    cond = None
    for lc, rc in pairs:
        c = left[lc].eqNullSafe(right[rc])
        cond = c if cond is None else cond & c
    return cond


def new_rows(incoming: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` whose key occurs in no row of ``existing`` (NULL keys match).

    This compares the key only and keeps every incoming row of a new key, repeats included, so it
    is neither ``subtract`` nor ``exceptAll``. Only the key columns of ``existing`` are read.
    """
    renamed = [f"__known_{i}" for i in range(len(keys))]
    known = existing.select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)]).distinct()
    cond = null_safe_match(incoming, known, list(zip(keys, renamed)))
    return incoming.join(known, cond, "left_anti")


def shares_a_key(rows: DataFrame, existing: DataFrame, keys: Sequence[str]) -> bool:
    """Whether any key of ``rows`` occurs in ``existing`` (NULL keys match); reads keys only."""
    renamed = [f"__known_{i}" for i in range(len(keys))]
    known = existing.select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)]).distinct()
    probe = rows.select(*keys).distinct()
    hit = probe.join(known, null_safe_match(probe, known, list(zip(keys, renamed))), "left_semi")
    return hit.limit(1).count() > 0


def null_safe_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add, per key, a NULL flag and the value with NULL replaced by a typed zero.

    Equality on these plain columns is NULL-safe equality on the keys, and unlike ``<=>`` join
    keys they are real columns: an operator grouped by them (with other columns) can reuse the
    partitioning of a join on them instead of shuffling again.
    """
    types = dict(df.dtypes)
    added, names = {}, []
    for i, k in enumerate(keys):
        t = types[k]
        if t == "string":
            zero = F.lit("")
        elif t == "boolean":
            zero = F.lit(False)
        elif t in ("date", "timestamp", "timestamp_ntz"):
            zero = F.lit("1970-01-01").cast(t)
        else:
            zero = F.lit(0).cast(t)
        added[f"__kn{i}"] = F.col(k).isNull()
        added[f"__kv{i}"] = F.coalesce(F.col(k), zero)
        names += [f"__kn{i}", f"__kv{i}"]
    return df.withColumns(added), names


def _first_loads(keyed: DataFrame, key_cols: list[str], load_col: str) -> DataFrame:
    first = keyed.groupBy(*key_cols).agg(F.min(load_col).alias("__first_load"))
    return first.select(*[F.col(c).alias(f"{c}_f") for c in key_cols], "__first_load")


def first_load_rows(
    rows: DataFrame, keys: Sequence[str], load_col: str = "load_date", known: DataFrame | None = None
) -> DataFrame:
    """Rows whose load is the earliest load holding their key; NULL keys count as one key.

    This is the result of applying the loads one by one with :func:`new_rows`, computed in one
    pass: the earliest load per key is a grouped minimum (partially aggregated before the shuffle,
    so a hot key costs one row per map task), and a semi-join keeps the rows of that load. It looks
    the rows up in a hash table of the keys, so whole rows are neither sorted nor spilled. Both
    join sides are shuffle stages, so adaptive execution can split a key holding a large share
    of all rows. Keys that occur in ``known`` keep no row; they are taken out of the earliest loads, so
    whole rows are still shuffled only once.
    """
    keyed, key_cols = null_safe_keys(rows, keys)
    first = _first_loads(keyed, key_cols, load_col)
    if known is not None:
        held = null_safe_keys(known.select(*keys), keys)[0].select(*key_cols).distinct()
        first = first.join(held, [first[f"{c}_f"] == held[c] for c in key_cols], "left_anti")
    cond = [keyed[c] == first[f"{c}_f"] for c in key_cols] + [keyed[load_col] == first["__first_load"]]
    return keyed.join(first.hint("shuffle_hash"), cond, "left_semi").drop(*key_cols)


def distinct_first_load_rows(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], load_col: str = "load_date"
) -> DataFrame:
    """Distinct ``columns`` of :func:`first_load_rows`.

    The rows are shuffled again by their own values. Grouping them within the join's partitions
    would save that, but would also keep adaptive execution from splitting a hot key's join.
    """
    return first_load_rows(rows, keys, load_col).select(*columns).distinct()


#: Columns of :func:`with_row_digest`.
ROW_DIGEST = ("__digest_a", "__digest_b")


def with_row_digest(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add two 64-bit hashes over ``columns``, equal where all of these are equal (NULL equal to NULL).

    A job that needs distinct rows but only few of their columns can shuffle those columns with the
    digest instead of whole rows. Two different rows share a digest with a chance of 2^-128.
    """
    nulls = F.concat_ws("", *[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return rows.withColumns({name: F.xxhash64(F.lit(i), nulls, *columns) for i, name in enumerate(ROW_DIGEST)})


def stored_keys(keys: DataFrame, name: str) -> tuple[DataFrame, bool]:
    """Store a set of keys; returns it, and whether it is small enough to be sent to every task (marked so then)."""
    path = fresh_path(keys.sparkSession, name)
    keys.write.parquet(path)
    stored = keys.sparkSession.read.schema(keys.schema).parquet(path)
    few = stored.count() <= SENT_KEYS
    return (F.broadcast(stored) if few else stored), few


def distinct_rows(rows: DataFrame) -> DataFrame:
    """The rows of ``rows.distinct()``, for stored rows of which few have a copy.

    A hash finds the rows that may have one, and only those are shuffled whole. Different rows with the
    same hash are compared too, so none is lost. Where very many rows have copies, all are shuffled.
    """
    hashed = rows.withColumn("__hash", F.xxhash64(*rows.columns))
    repeated, few = stored_keys(hashed.groupBy("__hash").count().filter("count > 1").select("__hash"), "repeated-rows")
    if not few:
        return rows.distinct()
    alone = hashed.join(repeated, "__hash", "left_anti").select(*rows.columns)
    return alone.unionByName(hashed.join(repeated, "__hash", "left_semi").select(*rows.columns).distinct())


def split_by_first_load(
    rows: DataFrame, keys: Sequence[str], load_col: str = "load_date"
) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected): rows of the first load holding their key, and the rows of later loads.

    Both halves probe the same first-load table, so a plan using both computes it once (the
    planner reuses the identical exchange).
    """
    keyed, key_cols = null_safe_keys(rows, keys)
    first = _first_loads(keyed, key_cols, load_col)
    same = [keyed[c] == first[f"{c}_f"] for c in key_cols]
    kept = keyed.join(first, same + [keyed[load_col] == first["__first_load"]], "left_semi").drop(*key_cols)
    rejected = keyed.join(first, same + [keyed[load_col] > first["__first_load"]], "left_semi").drop(*key_cols)
    return kept, rejected


def rows_not_in(rows: DataFrame, other: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of ``rows`` equal (NULL-safe, on ``columns``) to no row of ``other``.

    The anti-join is keyed on every column, so equal rows meet in one partition and a key shared
    by many different rows never pairs them up; repeats in ``other`` need no removal first.
    """
    renamed = [f"__o_{i}" for i in range(len(columns))]
    o = other.select(*[F.col(c).alias(r) for c, r in zip(columns, renamed)])
    return rows.join(o, null_safe_match(rows, o, list(zip(columns, renamed))), "left_anti")
