"""Drop lines that many documents share, except in the last document that holds them.

Every line is known by a 128-bit hash of its key: the line without white space at its ends and with
A-Z lower-cased. The different hashes are dealt into shards, and each shard becomes a minimal perfect
hash: a function that gives every hash of the shard a place of its own in plain arrays, which hold a
fingerprint, the number of documents and the largest document id. Lines of one document need no
entry. Documents then send the hashes of their lines to the shards and look them up in the arrays.

A line may stand in a third of all documents. Counts are summed up before they are shuffled, and a
shard that gets very many questions is copied to as many tasks as it needs, which costs little
because the arrays are small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.session import fresh_path

#: Lines in a shard on average.
SHARD_LINES = 1 << 20
#: Rows that leave a task at a time.
ROWS = 100_000
SPACES = b" \t\n\x0b\f\r"
#: Stands for a missing id: smaller than any other.
NO_ID = -(1 << 63)


def line_hashes(text: bytes, min_chars: int) -> Iterator[bytes | None]:
    """For each line of a UTF-8 text the hash of its key, or None where that has too few code points."""
    for line in text.split(b"\n"):
        key = line.strip(SPACES)
        long = len(key) >= min_chars and (key.isascii() or len(key.decode(errors="replace")) >= min_chars)
        yield xxhash.xxh3_128_digest(key.lower()) if long else None


def _places(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each 128-bit hash (halves ``a`` and ``b``) falls in a level of ``size`` places."""
    x = a ^ ((b + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    return (((x >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)).astype(np.int64)


@dataclass
class PerfectHash:
    """Gives each of ``n`` known 128-bit hashes its own number below ``n``, in about 3 bits each.

    At each level the hashes fall on twice as many places as there are hashes. Those alone on their
    place have found it; the others go on to the next level. The number is the rank of the place.
    """

    sizes: list[int]
    taken: np.ndarray

    @classmethod
    def of(cls, a: np.ndarray, b: np.ndarray) -> PerfectHash:
        """Build from the halves of different hashes."""
        sizes, levels = [], [np.zeros(0, bool)]
        while len(a):
            sizes.append(max(64, 2 * len(a)))
            at = _places(a, b, len(levels) - 1, sizes[-1])
            levels.append(np.bincount(at, minlength=sizes[-1]) == 1)
            left = ~levels[-1][at]
            a, b = a[left], b[left]
        return cls(sizes, np.concatenate(levels))

    def numbers(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of each hash; an unknown hash gets any number, or -1."""
        rank = np.cumsum(self.taken, dtype=np.int64) - 1
        out, left, start = np.full(len(a), -1), np.arange(len(a)), 0
        for level, size in enumerate(self.sizes):
            at = start + _places(a[left], b[left], level, size)
            found = self.taken[at]
            out[left[found]] = rank[at[found]]
            left, start = left[~found], start + size
        return out


SHARD = "shard long, copies int, sizes array<int>, taken binary, prints binary, counts binary, lasts binary"


def _shard(rows: pd.DataFrame, questions: int) -> pd.DataFrame:
    """One shard's arrays from all its different lines (``a``, ``b``, ``docs``, ``lines``, ``last``)."""
    shared = rows[rows["docs"] > 1]
    a, b = (shared[c].to_numpy().view(np.uint64) for c in "ab")
    index = PerfectHash.of(a, b)
    order = np.argsort(index.numbers(a, b))
    counts = np.minimum(shared["docs"].to_numpy(), (1 << 32) - 1).astype(np.uint32)
    return pd.DataFrame(
        {
            "shard": [rows["shard"].iloc[0]],
            "copies": [-(-int(rows["lines"].sum()) // questions) if len(shared) else 0],
            "sizes": [index.sizes],
            "taken": [np.packbits(index.taken).tobytes()],
            "prints": [b[order].tobytes()],
            "counts": [counts[order].tobytes()],
            "lasts": [shared["last"].to_numpy()[order].tobytes()],
        }
    )


def _looked_up(batches: Iterator[pd.DataFrame], min_docs: int) -> Iterator[pd.DataFrame]:
    """Lines to drop, from rows sorted by ``cell`` in which each cell's arrays come before its lines."""
    index, arrays = PerfectHash([], np.zeros(0, bool)), {}
    for batch in batches:
        cells = batch["cell"].to_numpy()
        new = batch["taken"].notna().to_numpy()
        cuts = np.flatnonzero(np.r_[True, new[1:] | (cells[1:] != cells[:-1])]) if len(batch) else []
        for start, end in zip(cuts, [*cuts[1:], len(batch)], strict=True):
            if new[start]:
                row = batch.iloc[start]
                sizes = [int(s) for s in row["sizes"]]
                index = PerfectHash(sizes, np.unpackbits(np.frombuffer(row["taken"], np.uint8), count=sum(sizes)).astype(bool))
                kinds = {"prints": np.uint64, "counts": np.uint32, "lasts": np.int64}
                arrays = {c: np.frombuffer(row[c], kind) for c, kind in kinds.items()}
                start += 1
            asked = batch.iloc[start:end]
            if not len(asked):
                continue
            a, b = (asked[c].to_numpy().view(np.uint64) for c in "ab")
            at = index.numbers(a, b)
            known = (at >= 0) & (arrays["prints"][at] == b)
            drop = known & (arrays["counts"][at] >= min_docs) & (arrays["lasts"][at] != asked["id"].to_numpy())
            yield asked.loc[drop, ["id", "a"]]


def _hashed_lines(docs: DataFrame, min_chars: int, at_a_time: int) -> DataFrame:
    """Every long enough line of ``id`` and ``text`` as ``id``, ``a``, ``b`` and whether it is the text's first such line."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, hashes, first = [], [], []

        def rows() -> pd.DataFrame:
            halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            out = pd.DataFrame({"id": np.array(ids, np.int64), "a": halves[:, 0], "b": halves[:, 1], "first": np.array(first, bool)})
            for held in (ids, hashes, first):
                held.clear()
            return out

        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                seen = set()
                for key in line_hashes(text, min_chars):
                    if key is None:
                        continue
                    ids.append(doc)
                    hashes.append(key)
                    first.append(key not in seen)
                    seen.add(key)
                    if len(ids) >= at_a_time:
                        yield rows()
        yield rows()

    return docs.mapInPandas(hashed, "id long, a long, b long, first boolean")


def _written(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def without_common_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Drop lines whose key has ``min_chars`` code points and stands in ``min_docs`` documents (at least 2).

    The key is the line without white space at its ends, with A-Z lower-cased. The document with the
    largest id that holds a key keeps all its lines of it. Returns ``doc_id`` (a long), ``n_lines``,
    ``n_dropped`` and ``kept``, the other lines joined by newlines, one row per input row.

    A null or empty text is one empty line. Each row counts as a document, also if its id is repeated;
    rows with the same id keep and lose the same keys. A missing id is smaller than any other. Other
    columns are left out.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be 2 or more")
    spark = docs.sparkSession
    rows = docs.select(
        F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(NO_ID)).alias("id"),
        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    lines = _written(_hashed_lines(rows, min_chars, ROWS), "lines")
    n = lines.count()
    shards = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), n // SHARD_LINES)
    questions = 2 * (1 + n // shards)  # for one copy of a shard
    lines = lines.withColumn("shard", F.pmod("a", F.lit(shards)))
    different = lines.groupBy("shard", "a", "b").agg(
        F.count_if("first").alias("docs"), F.count("*").alias("lines"), F.max("id").alias("last")
    )
    index = _written(different.groupBy("shard").applyInPandas(lambda rows: _shard(rows, questions), SHARD), "line-index").filter("copies > 0")

    # a line asks one of the copies of its shard
    copy = F.pmod(F.xxhash64("id", "b"), F.col("copies"))
    asked = lines.join(index.select("shard", "copies"), "shard").select(F.xxhash64("shard", copy).alias("cell"), "id", "a", "b")
    told = index.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies").cast("long") - 1)))
    told = told.withColumn("cell", F.xxhash64("shard", "copy")).drop("shard", "copies", "copy")
    told = told.withColumns({c: F.lit(0).cast("long") for c in ("id", "a", "b")})  # pandas keeps whole numbers only without nulls
    both = asked.unionByName(told, allowMissingColumns=True).repartition("cell").sortWithinPartitions("cell", F.col("taken").isNull())
    common = both.mapInPandas(lambda batches: _looked_up(batches, min_docs), "id long, a long")
    common = common.groupBy("id").agg(F.collect_set("a").alias("common"))

    @F.pandas_udf("n_lines long, n_dropped long, kept string")
    def cut(texts: pd.Series, common: pd.Series) -> pd.DataFrame:
        out = []
        for body, gone in zip(texts, common, strict=True):
            n = body.count(b"\n") + 1
            if gone is None:
                out.append((n, 0, body.decode(errors="replace")))
                continue
            gone = set(gone.tolist())
            hashes = line_hashes(body, min_chars)
            kept = [x for x, h in zip(body.split(b"\n"), hashes, strict=True) if h is None or int.from_bytes(h[:8], "little", signed=True) not in gone]
            out.append((n, n - len(kept), b"\n".join(kept).decode(errors="replace")))
        return pd.DataFrame(out, columns=["n_lines", "n_dropped", "kept"])

    done = rows.join(common, "id", "left").select("id", cut.asNondeterministic()("text", "common").alias("cut"))
    return done.select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "cut.*")


def document_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What shared lines take from every document of the folder's ``documents`` table, with a digest of the rest."""
    cut = without_common_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
