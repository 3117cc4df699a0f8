"""Language-model scores of documents: stupid backoff over the corpus's own n-gram counts.

Every document is scored by the n-grams of all others: what a document adds to a count is taken off
before it is used, or any text would look familiar. A word's score is the share of its longest known
n-gram among those with the same beginning; each step to a shorter n-gram costs a constant factor
(Brants et al., "Large Language Models in Machine Translation", 2007).

The count table is partitioned by n-gram hash. Blocks of documents join it with their own n-grams,
each different one once, and sum the scores per document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.exchange import NO_ID, SENT, answered, answers, in_blocks, questions


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Grams:
    """The n-grams of a block's documents: for each order, a key per word that ends one."""

    def __init__(self, rows: pd.DataFrame, order: int, bits: int):
        texts = pc.utf8_lower(pa.array(rows["text"], pa.binary()).cast(pa.string()))
        split = pc.ascii_split_whitespace(texts)
        words = pc.list_flatten(split)
        doc = pc.list_parent_indices(split).to_numpy()
        full = pc.fill_null(pc.not_equal(words, ""), False).to_numpy(zero_copy_only=False)
        coded = words.dictionary_encode()
        names = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
        word = (names[coded.indices.to_numpy()] if len(names) else np.zeros(0, np.uint64))[full]
        self.doc, shift = doc[full], np.uint64(64 - bits)
        self.begins = np.flatnonzero(np.r_[True, self.doc[1:] != self.doc[:-1]]) if len(word) else np.zeros(0, np.int64)
        place = np.arange(len(word))
        place -= np.repeat(self.begins, np.diff(np.r_[self.begins, len(word)]))
        self.keys, self.valid, gram = [], [], np.zeros(len(word), np.uint64)
        for n in range(1, order + 1):
            longer = np.r_[np.zeros(min(n - 1, len(word)), np.uint64), word[: len(word) - n + 1] if n <= len(word) else word[:0]]
            gram = _mixed(gram * np.uint64(0x9E3779B97F4A7C15) + longer + np.uint64(n))
            self.keys.append(gram >> shift)
            self.valid.append(place >= n - 1)

    def different(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted different keys, each one's count, and the place of every valid key among them."""
        every = np.concatenate([k[v] for k, v in zip(self.keys, self.valid, strict=True)])
        return np.unique(every, return_inverse=True, return_counts=True)

    def others(self, totals: np.ndarray) -> list[np.ndarray]:
        """For each order and word, how often its n-gram occurs in all other documents."""
        _, which, _ = self.different()
        ends = np.cumsum([v.sum() for v in self.valid])
        out = []
        for part, valid in zip(np.split(which, ends[:-1]), self.valid, strict=True):
            pair = self.doc[valid].astype(np.uint64) << np.uint64(32) | part.astype(np.uint64)
            _, at, own = np.unique(pair, return_inverse=True, return_counts=True)
            count = np.zeros(len(valid))
            count[valid] = totals[part].astype(np.float64) - own[at]
            out.append(count)
        return out


def backoff_scores(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", order: int = 3, factor: float = 0.4) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``log_score`` and ``mean_log_score``.

    Scores are natural logarithms, summed over all words of the lower-cased text. A word that occurs in
    no other document counts as seen half a time. Null and wordless texts score 0 with a null mean.
    Copies are documents of their own and vouch for each other. Other columns are left out.
    """
    blocks = in_blocks(docs, doc_id, text, keys_per_byte=0.1 * order)
    parts, bits = blocks.parts, blocks.key_bits(18)

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        keys, _, counts = _Grams(rows, order, bits).different()
        return questions(int(rows["block"].iloc[0]), keys, parts, bits, counts)

    words = F.size(F.split(F.btrim(F.col(f"`{text}`").cast("string"), F.lit(" \t\n\x0b\f\r")), r"[ \t-\r]+"))
    n_words = docs.agg(F.sum(F.greatest(words, F.lit(0)))).first()[0] or 0

    def score(rows: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        grams = _Grams(rows, order, bits)
        counts = grams.others(answered(told, total=True))
        value = np.log(np.maximum(counts[0], 0.5) / max(n_words, 1)) + (order - 1) * np.log(factor)
        for n in range(1, order):
            # the beginning of a word's n-gram is the shorter n-gram of the word before it
            before = np.r_[0.0, counts[n - 1][:-1]] if len(value) else value
            known = counts[n] > 0
            share = np.log(counts[n][known] / np.maximum(before[known], counts[n][known]))
            value[known] = share + (order - 1 - n) * np.log(factor)
        total = np.bincount(grams.doc, value, len(rows))
        length = np.bincount(grams.doc, minlength=len(rows))
        return pd.DataFrame({"doc_id": rows["id"].to_numpy(), "n_words": length, "log_score": total})

    asked = blocks.rows.groupBy("block").applyInPandas(ask, SENT)
    told = answers(asked, parts, total=True)
    scored = blocks.rows.groupBy("block").cogroup(told.groupBy("block")).applyInPandas(score, "doc_id long, n_words long, log_score double")
    mean = F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))
    return scored.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_words", "log_score", mean.alias("mean_log_score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Backoff scores of every document of the folder's ``documents`` table."""
    return backoff_scores(spark.read.parquet(f"{folder}/documents.parquet"))
