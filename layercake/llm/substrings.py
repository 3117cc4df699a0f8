"""Remove byte strings that an earlier document holds already, by difference-cover suffix sorting.

Sorting all suffixes of a corpus to find equal neighbours needs every byte position. A difference
cover samples few of them and still has, for any two positions, a shift below its period at which
both are sampled. Two equal strings of ``length`` bytes therefore contain equal shorter strings at
sampled positions:

1. Suffixes at sampled positions are compared by their first ``length - period + 1`` bytes.
2. Only positions near a sampled one that met an equal stay; the rest of the corpus is unique.
3. The suffixes that stay, sampled or not, are compared by their first ``length`` bytes, and those
   with an equal in an earlier document mark their bytes.

Prefixes are named by hashes instead of ranks, so that equal ones meet in one task wherever they lie,
and comparing neighbours needs no total order over the corpus. A full name is made of two hashes: that of
the string's first half tells the task, and that of the whole is compared there. So names grow with the number of tasks, and a false match
stays unlikely: up to 30 GB of text one is to be expected in 16 runs at most, in 1 TB in about 4 runs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.exchange import NO_ID, SENT, answered, answers, different, in_blocks, part_of, questions, stored_answers

#: A difference cover: every difference modulo 21 occurs between two of these residues.
PERIOD, COVER = 21, (3, 6, 7, 12, 14)
_BYTES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... modulo 2**64."""
    return np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)])


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which the name of any string in ``data`` follows in one step."""
    size = 1 << max(20, len(data).bit_length())
    return np.r_[np.uint64(0), np.cumsum(_BYTES[data] * _powers(size, _BASE)[: len(data)])]


def names_at(sums: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """64-bit names of the strings of ``length`` bytes that start at the places ``at``."""
    size = 1 << max(20, (len(sums) - 1).bit_length())
    names = (sums[at + length] - sums[at]) * _powers(size, pow(_BASE, -1, 1 << 64))[at]
    names ^= names >> np.uint64(32)
    names *= np.uint64(0xD6E8FEB86659FD93)
    return names ^ (names >> np.uint64(32))


def _numbered(part: np.ndarray, names: np.ndarray, bits: int, number: bool = True) -> tuple[np.ndarray | None, np.ndarray, np.ndarray]:
    """The number of each pair among the different ones in ascending order, and these; names have ``bits`` bits.

    Without ``number`` the numbers may be left out, which is faster.
    """
    if bits + int(part.max(initial=0)).bit_length() <= 64:  # one short key sorts faster
        keys = (part.astype(np.uint64) << np.uint64(bits % 64)) | names
        keys, which = np.unique(keys, return_inverse=True) if number else (different(keys), None)
        return which, (keys >> np.uint64(bits % 64)).astype(np.int64) if bits < 64 else np.zeros(len(keys), np.int64), keys & np.uint64((1 << bits) - 1)
    order = np.lexsort((names, part))
    part, names = part[order], names[order]
    new = np.ones(len(order), bool)
    new[1:] = (part[1:] != part[:-1]) | (names[1:] != names[:-1])
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return which, part[new], names[new]


class _Block:
    """Names of one block's documents, in the order of their ids."""

    def __init__(self, rows: pd.DataFrame, length: int, short_bits: int, bits: int, parts: int):
        self.rows = rows.sort_values("id", kind="stable")
        self.length, self.short_bits, self.bits, self.parts = length, short_bits, bits, parts
        self.data = [np.frombuffer(t, np.uint8) for t in self.rows["text"]]
        self.sums = [prefix_sums(d) for d in self.data]
        ids = self.rows["id"].to_numpy()
        self.order = np.cumsum(np.r_[0, ids[1:] != ids[:-1]]) if len(ids) else ids

    def sampled(self) -> tuple[list[np.ndarray], np.ndarray]:
        """Sampled positions of each document and the short names there."""
        short = self.length - PERIOD + 1
        places, names = [], []
        for data, sums in zip(self.data, self.sums, strict=True):
            n = max(0, len(data) - short + 1)
            at = (np.arange(0, n, PERIOD)[:, None] + np.array(COVER)).ravel()
            at = at[at < n]
            places.append(at)
            names.append(names_at(sums, at, short) >> np.uint64(64 - self.short_bits))
        return places, np.concatenate([np.zeros(0, np.uint64), *names])

    def staying(self, elsewhere: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Positions near a repeated short name, and the full names there: a range, and bits of the name in it."""
        places, names = self.sampled()
        _, which = np.unique(names, return_inverse=True)
        sizes = [len(p) for p in places]
        owner = np.repeat(self.order, sizes)
        low = np.full(len(elsewhere), len(self.order))
        high = np.full(len(elsewhere), -1)
        np.minimum.at(low, which, owner)
        np.maximum.at(high, which, owner)
        repeated = np.split((elsewhere | (low < high))[which], np.cumsum(sizes)[:-1]) if sizes else []
        at, full, part = [], [], [np.zeros(0, np.int64)]
        for data, sums, place, hit in zip(self.data, self.sums, places, repeated, strict=True):
            n = max(0, len(data) - self.length + 1)
            edge = np.zeros(n + PERIOD + 1, np.int32)
            found = place[hit]
            np.add.at(edge, np.maximum(found - PERIOD + 1, 0), 1)
            np.add.at(edge, np.minimum(found + 1, n), -1)
            stay = np.flatnonzero(np.cumsum(edge[:n]) > 0)
            at.append(stay)
            full.append(names_at(sums, stay, self.length) >> np.uint64(64 - self.bits))
            part.append(part_of(names_at(sums, stay, self.length // 2), self.parts))
        return at, np.concatenate(part), np.concatenate([np.zeros(0, np.uint64), *full])

    def covered(self, elsewhere: np.ndarray, earlier: np.ndarray) -> list[np.ndarray]:
        """For each document, which of its bytes an earlier document holds already."""
        places, part, names = self.staying(elsewhere)
        which, _, _ = _numbered(part, names, self.bits)
        sizes = [len(p) for p in places]
        owner = np.repeat(self.order, sizes)
        first = np.full(len(earlier), len(self.order))
        np.minimum.at(first, which, owner)
        again = np.split(earlier[which] | (first[which] < owner), np.cumsum(sizes)[:-1]) if sizes else []
        out = []
        for data, place, hit in zip(self.data, places, again, strict=True):
            edge = np.zeros(len(data) + 1, np.int32)
            edge[place[hit]] += 1
            edge[place[hit] + self.length] -= 1
            out.append(np.cumsum(edge[:-1]) > 0)
        return out


def repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """Drop every byte covered by a ``length``-byte string that starts in a document of smaller id too.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the
    remaining bytes (binary, as a cut may fall inside a character), one row per input row. Strings are
    judged on the input and never cross documents. Rows with the same id are one document and do not
    shorten each other; a null id comes after all others. Null texts count as empty, other columns
    are left out.
    """
    if length <= PERIOD:
        raise ValueError(f"length must be over {PERIOD}")
    blocks = in_blocks(docs, doc_id, text)
    parts, short_bits = blocks.parts, blocks.key_bits(8)
    # with its range, a full name has enough bits for one false match in 16 runs at most, as far as 64 bits reach
    bits = min(64, max(32, 2 * int(blocks.size).bit_length() + 3 - (parts.bit_length() - 1)))
    open_block = lambda rows: _Block(rows, length, short_bits, bits, parts)

    def ask_short(rows: pd.DataFrame) -> pd.DataFrame:
        return questions(int(rows["block"].iloc[0]), different(open_block(rows).sampled()[1]), parts, short_bits)

    def ask_full(rows: pd.DataFrame, elsewhere: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return questions(0, np.zeros(0, np.uint64), parts, bits)
        _, part, names = _numbered(*open_block(rows).staying(answered(elsewhere))[1:], bits, number=False)
        return questions(int(rows["block"].iloc[0]), names, parts, bits, part=part)

    def cut(rows: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        block = open_block(rows)
        gone = block.covered(answered(told[~told["full"]]), answered(told[told["full"]]))
        return pd.DataFrame(
            {
                "doc_id": block.rows["id"].to_numpy(),
                "n_bytes": [len(g) for g in gone],
                "n_removed": [int(g.sum()) for g in gone],
                "n_spans": [int((g & ~np.r_[False, g[:-1]]).sum()) if len(g) else 0 for g in gone],
                "kept": [d[~g].tobytes() for d, g in zip(block.data, gone, strict=True)],
            }
        )

    rows = blocks.rows
    # answers are small: once they are written, the questions need no more disk
    short = stored_answers(answers(rows.groupBy("block").applyInPandas(ask_short, SENT), parts))
    full = answers(rows.groupBy("block").cogroup(short.groupBy("block")).applyInPandas(ask_full, SENT), parts, earlier=True)
    full = stored_answers(full)
    told = short.withColumn("full", F.lit(False)).unionByName(full.withColumn("full", F.lit(True)))
    out = rows.groupBy("block").cogroup(told.groupBy("block")).applyInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeats of 50 bytes take from every document of the folder, with a digest of the rest."""
    cut = repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
