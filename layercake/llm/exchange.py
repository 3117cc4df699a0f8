"""Corpus-wide facts about hashed keys, asked for by blocks of documents.

Operators that compare every n-gram of a corpus would shuffle one row per n-gram. Here documents are
dealt into blocks by id, and a block asks about its different keys once: sorted, cut into ranges, and
packed as differences of a few bytes. Spark shuffles the packed ranges, one task per range compares
the blocks' keys, and the answers return in the order in which the keys were sent. A key that fills
a third of the corpus is one entry per block, and an empty range sends nothing.

Blocks follow the order of ids: a document in an earlier block has a smaller id. Everything is a
function of the block's rows, whatever their order, so a lost task can be run again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.session import fresh_path

#: Bytes of text in a block, and keys in a range, that one task holds at a time.
BLOCK_BYTES, RANGE_KEYS = 8 << 20, 2_500_000
NO_ID = (1 << 63) - 1
SENT = "block int, part int, keys binary, counts binary"


@dataclass(frozen=True)
class Blocks:
    """Documents as ``block``, ``id`` and UTF-8 ``text``, and how their keys are packed."""

    rows: DataFrame
    parts: int
    size: int

    def key_bits(self, spare: int) -> int:
        """Bits of a key so that a given one meets a false partner once in ``2**spare`` cases."""
        return min(64, int(self.size).bit_length() + spare)


def in_blocks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keys_per_byte: float = 0.3) -> Blocks:
    """Deal documents into blocks of consecutive ids; null ids come last, null texts are empty."""
    rows = docs.select(
        F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(NO_ID)).alias("id"),
        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + size // BLOCK_BYTES
    marks = [i / count for i in range(1, count)]
    bounds = np.array(rows.agg(F.percentile_approx("id", marks, 100 * count)).first()[0] if marks else [], np.int64)

    @F.arrow_udf("int")
    def block(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.to_numpy(zero_copy_only=False), side="left"), pa.int32())

    rows = rows.withColumn("block", block("id")).repartition(count, "block")
    return Blocks(rows, 1 + int(size * keys_per_byte) // RANGE_KEYS, size)


def _pack(values: np.ndarray) -> bytes:
    """64-bit integers, compressed by significance of their bytes, so that unused ones take no room."""
    return zstandard.compress(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def different(keys: np.ndarray) -> np.ndarray:
    """Sorted different keys; for millions of them this is many times faster than ``np.unique``."""
    keys = np.sort(keys)
    return keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The range, of ``parts`` equal ones, that each 64-bit key lies in."""
    return (((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)


def questions(
    block: int, keys: np.ndarray, parts: int, bits: int, counts: np.ndarray | None = None, part: np.ndarray | None = None
) -> pd.DataFrame:
    """Rows that ask about a block's sorted, different keys of ``bits`` bits.

    ``part`` deals the keys by something else than their own value; they are sorted by it first then.
    """
    part = part_of(keys << np.uint64(64 - bits), parts) if part is None else part
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(keys) else np.zeros(0, np.int64)
    ends = np.r_[starts[1:], len(keys)]
    rows = [
        (block, int(part[a]), _pack(np.diff(keys[a:b], prepend=np.uint64(0))), None if counts is None else _pack(counts[a:b]))
        for a, b in zip(starts, ends, strict=False)
    ]
    return pd.DataFrame(rows, columns=["block", "part", "keys", "counts"])


def answers(asked: DataFrame, parts: int, total: bool = False, earlier: bool = False) -> DataFrame:
    """Answer every question: rows of ``block``, ``part``, ``n`` and ``answer``, a value for each key.

    ``total``: the sum of the key's counts over all blocks. ``earlier``: whether an earlier block has
    the key. Otherwise: whether any other block has it.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        keys = [np.cumsum(_unpack(k), dtype=np.uint64) for k in rows["keys"]]
        sizes = np.array([len(k) for k in keys])
        everything = np.concatenate(keys)
        order = np.argsort(everything, kind="stable")
        ordered = everything[order]
        new = np.r_[True, ordered[1:] != ordered[:-1]]
        out = np.empty(len(ordered), np.uint64 if total else bool)
        if total:
            counts = np.concatenate([_unpack(c) for c in rows["counts"]])[order]
            out[order] = np.add.reduceat(counts, np.flatnonzero(new))[np.cumsum(new) - 1]
        elif earlier:
            out[order] = ~new
        else:
            out[order] = ~(new & np.r_[new[1:], True])
        cut = np.split(out, np.cumsum(sizes)[:-1])
        packed = [_pack(x) if total else np.packbits(x).tobytes() for x in cut]
        return pd.DataFrame({"block": rows["block"], "part": rows["part"], "n": sizes, "answer": packed})

    return asked.repartition(parts, "part").groupBy("part").applyInPandas(compare, "block int, part int, n int, answer binary")


def stored_answers(told: DataFrame) -> DataFrame:
    """The answers as a table in the shared work folder, with the shuffle files of the questions deleted.

    Spark keeps shuffle files until the driver collects its garbage; this setting ends them with the query.
    """
    spark, path = told.sparkSession, fresh_path(told.sparkSession, "answers")
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        told.write.parquet(path)
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
    return spark.read.parquet(path)


def answered(rows: pd.DataFrame, total: bool = False) -> np.ndarray:
    """The answers to a block's keys, in the order of the keys."""
    rows = rows.sort_values("part")
    if total:
        return np.concatenate([np.zeros(0, np.uint64), *map(_unpack, rows["answer"])])
    bits = [np.unpackbits(np.frombuffer(a, np.uint8), count=n) for a, n in zip(rows["answer"], rows["n"], strict=True)]
    return np.concatenate([np.zeros(0, np.uint8), *bits]).astype(bool)
