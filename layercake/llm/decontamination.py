"""Find passages of benchmark items in documents, small edits included.

An item of ``m`` characters may differ from its copy by ``k`` edits. Cut into ``k + 1`` pieces, at
least one piece must then occur unchanged, because ``k`` edits cannot touch them all. All pieces of
all items are searched in one pass over a text; each hit proposes a place, and the bit-parallel edit
distance of Myers decides over it. In short items an edit can change everything, so they must occur
unchanged and as whole words.

Items are a query set: they are handed to the tasks in blocks of bounded size, and every block is
matched against every document.
"""

from __future__ import annotations

from collections import defaultdict

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.batches import unused_name

#: Bytes of item texts that are sent to the tasks at once.
BLOCK_BYTES = 8 << 20


def plain(text: str) -> str:
    """Lower case with single spaces, as both sides are compared."""
    return " ".join(text.lower().split())


def best_match(pattern: str, text: str, budget: int) -> tuple[int, int] | None:
    """Fewest edits of ``pattern`` against any substring of ``text``, and where that one ends."""
    m = len(pattern)
    at = text.find(pattern)
    if at >= 0:
        return 0, at + m
    where: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        where[c] |= 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    plus, minus, score, best = full, 0, m, None
    for i, c in enumerate(text):
        eq = where.get(c, 0)
        xv = eq | minus
        xh = (((eq & plus) + plus) ^ plus) | eq
        up, down = minus | (full & ~(xh | plus)), plus & xh
        score += 1 if up & top else -1 if down & top else 0
        up, down = (up << 1) & full, (down << 1) & full
        plus, minus = down | (full & ~(xv | up)), up & xv
        if score <= budget and (best is None or score < best[0]):
            best = score, i + 1
    return best


def _parted(text: str, at: int) -> bool:
    """Whether no word goes on across this place."""
    return not (0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum())


class ItemMatcher:
    """Finds a block of items in texts; those under ``min_chars`` characters only as they are."""

    def __init__(self, items: list[tuple[int, str]], edits: float, min_chars: int):
        self.min_chars = min_chars
        self.items = [(i, t, int(edits * len(t)) if len(t) >= min_chars else 0) for i, t in items]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, text, k) in enumerate(self.items):
            cuts = [len(text) * j // (k + 1) for j in range(k + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                pieces[text[a:b]].append((n, a))
        self.search = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.search.add_word(piece, (len(piece), places))
        self.search.make_automaton()

    def matches(self, text: str) -> list[dict]:
        text = plain(text)
        starts: dict[int, set[int]] = defaultdict(set)
        for end, (length, places) in self.search.iter(text):
            for n, offset in places:
                starts[n].add(end - length + 1 - offset)
        out = []
        for n, found in starts.items():
            item_id, item, k = self.items[n]
            if len(item) < self.min_chars:
                if any(_parted(text, a) and _parted(text, a + len(item)) for a in found):
                    out.append({"item_id": item_id, "edits": 0})
                continue
            windows: list[list[int]] = []
            for start in sorted(found):
                a, b = max(0, start - k), start + len(item) + k
                if windows and a <= windows[-1][1] - len(item) + k:
                    windows[-1][1] = b
                else:
                    windows.append([a, b])
            hits = [x for a, b in windows if (x := best_match(item, text[a:b], k))]
            if hits:
                out.append({"item_id": item_id, "edits": min(h[0] for h in hits)})
        return sorted(out, key=lambda x: x["item_id"])


def _blocks(items: DataFrame, item_id: str, text: str) -> list[list[tuple[int, str]]]:
    """The items in blocks of about ``BLOCK_BYTES``, without empty ones."""
    rows = items.select(F.col(f"`{item_id}`").cast("long").alias("i"), F.col(f"`{text}`").cast("string").alias("t"))
    rows = rows.filter(F.col("i").isNotNull() & F.col("t").isNotNull())
    size = rows.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    count = 1 + size // BLOCK_BYTES
    block = F.pmod(F.xxhash64("i", "t"), F.lit(count))
    blocks = ([(r.i, plain(r.t)) for r in rows.filter(block == b).distinct().collect()] for b in range(count))
    return [[x for x in b if x[1]] for b in blocks]


def _search(spark: SparkSession, block: list[tuple[int, str]], edits: float, min_chars: int):
    """A function of text columns that finds the items of one block."""
    shared = spark.sparkContext.broadcast(block)
    matcher: list[ItemMatcher] = []

    @F.pandas_udf("array<struct<item_id: long, edits: int>>")
    def search(texts: pd.Series) -> pd.Series:
        if not matcher:
            matcher.append(ItemMatcher(shared.value, edits, min_chars))
        return pd.Series([matcher[0].matches(t or "") for t in texts], dtype=object)

    return search


def item_matches(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    edits: float = 0.08,
    min_chars: int = 40,
) -> Column:
    """Array column of the items found in each text: structs of ``item_id`` and ``edits``.

    Up to ``edits`` times an item's length may differ. Short items (under ``min_chars`` characters)
    count only where they stand unchanged and as whole words. Null and empty items are not searched
    for; a null or empty text has no match. Items that share an id count as one.
    """
    blocks = [b for b in _blocks(items, item_id, item_text) if b]
    found = [_search(docs.sparkSession, b, edits, min_chars)(F.col(f"`{text}`").cast("string")) for b in blocks]
    return F.concat(*found) if found else F.array().cast("array<struct<item_id: long, edits: int>>")


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """Remove the documents that hold a benchmark item; all columns and other rows stay as they are."""
    held = unused_name(docs, "matches")
    return docs.withColumn(held, item_matches(docs, items, text, **options)).filter(F.size(held) == 0).drop(held)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item found in it, with the fewest edits between them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    matches = item_matches(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return (
        docs.select("doc_id", F.explode(matches).alias("match"))
        .groupBy("doc_id", "match.item_id")
        .agg(F.min("match.edits").cast("long").alias("edits"))
    )
