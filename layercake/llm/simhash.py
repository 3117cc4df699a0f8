"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

A fingerprint is the bitwise majority over the hashes of a document's word shingles. To link
fingerprints, the set of distinct ones is joined with itself as a binary trie: pairs of trie nodes
are walked down together, the bits in which they differ are added up, and a pair is given up once
it differs in more bits than allowed.

The trie is spread over the cluster by pigeonhole: two fingerprints that differ in at most ``d``
bits agree in at least one of ``d + 1`` blocks of bits. Each block in turn becomes the top of a
trie, so a walk never leaves the subtree below one block value, which is the unit of work. A
subtree with very many fingerprints is cut further into pairs of its own child nodes. Walks report
which fingerprints hang together, never all pairs, and skip node pairs already known to be linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.batches import whole_groups
from layercake.operators.graph import bipartite_components
from layercake.session import fresh_path

#: Fingerprints in one subtree above which it is cut into pairs of child nodes.
SUBTREE_SIZE = 50_000


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of a UTF-8 text, as a signed integer; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    last = max(1, len(words) - shingle + 1)
    size = min(shingle, len(words))
    hashes = np.fromiter((digest(joined[starts[i] : starts[i + size] - 1], 42) for i in range(last)), np.uint64, last)
    counts = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 16):
        part = hashes[at : at + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > last, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text: str = "text", into: str = "fingerprint", shingle: int = 4) -> DataFrame:
    """Add the SimHash of each text over ``shingle``-word shingles as a signed 64-bit column.

    Letters A-Z are lower-cased and words are split at ASCII white space. A shorter text is one
    shingle; a null or wordless one gets 0.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t or b"", shingle) for t in texts], dtype="int64")

    return docs.withColumn(into, simhash.asNondeterministic()(F.col(f"`{text}`").cast("string").cast("binary")))


def _labels(n: int, a: np.ndarray, b: np.ndarray, start: np.ndarray | None = None) -> np.ndarray:
    """Smallest member of the component of each of ``n`` nodes joined by the links a-b."""
    label = np.arange(n) if start is None else start.copy()
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        low, high = np.minimum(x, y)[apart], np.maximum(x, y)[apart]
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]


def trie_components(keys: np.ndarray, values: np.ndarray, sides: np.ndarray, depth: int, budget: int) -> np.ndarray:
    """Component labels of distinct ``values`` of ``depth`` bits linked within ``budget`` bits.

    Only values with the same key are compared, and of those with different sides (0 and 1) only
    pairs across; side 2 compares all. Rows must be sorted by key, side and value.
    """
    n = len(values)
    if n < 2:
        return np.arange(n)
    top = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (sides[1:] != sides[:-1])])
    ends = np.r_[top[1:], n]
    # neighbours in sorted order are often close: linking them first lets whole nodes be skipped
    near = np.flatnonzero((keys[1:] == keys[:-1]) & (np.bitwise_count(values[1:] ^ values[:-1]) <= budget))
    label = _labels(n, near, near + 1)
    alone = sides[top] == 2
    cross = np.flatnonzero((sides[top[:-1]] == 0) & (sides[top[1:]] == 1) & (keys[top[:-1]] == keys[top[1:]])) if len(top) > 1 else np.array([], int)
    a = np.r_[top[alone], top[cross]]
    b = np.r_[top[alone], top[cross + 1]]
    ae, be = np.r_[ends[alone], ends[cross]], np.r_[ends[alone], ends[cross + 1]]
    stack = [(depth, a, ae, b, be, np.zeros(len(a), np.int64))]
    while stack:
        left, a, ae, b, be, used = stack.pop()
        if len(a) > 1 << 18:  # walk down one half after the other
            half = len(a) // 2
            stack += [(left, a[s], ae[s], b[s], be[s], used[s]) for s in (slice(half, None), slice(half))]
            continue
        changes = np.cumsum(np.r_[0, label[1:] != label[:-1]])
        linked = (label[a] == label[b]) & (changes[ae - 1] == changes[a]) & (changes[be - 1] == changes[b])
        a, ae, b, be, used = (x[~linked] for x in (a, ae, b, be, used))
        single = (ae - a == 1) & (be - b == 1)
        if single.any():
            x, y = a[single], b[single]
            close = np.bitwise_count(values[x] ^ values[y]) <= budget
            label = _labels(n, x[close], y[close], label)
            a, ae, b, be, used = (x[~single] for x in (a, ae, b, be, used))
        if not len(a) or not left:
            continue
        bit = np.uint64(left - 1)
        ones = np.cumsum(np.r_[0, (values >> bit) & np.uint64(1)]).astype(np.int64)
        am, bm = ae - (ones[ae] - ones[a]), be - (ones[be] - ones[b])  # where each node's 1-child begins
        same = (a == b) & (ae == be)
        pairs = [(a, am, b, bm, used), (am, ae, bm, be, used), (a, am, bm, be, used + 1)]
        pairs.append(tuple(x[~same] for x in (am, ae, b, bm, used + 1)))
        a, ae, b, be, used = (np.concatenate(x) for x in zip(*pairs, strict=True))
        going = (ae > a) & (be > b) & (used <= budget)
        stack.append((left - 1, *(x[going] for x in (a, ae, b, be, used))))
    return label


def fingerprint_links(fingerprints: DataFrame, column: str, max_distance: int, subtree: int = SUBTREE_SIZE) -> DataFrame:
    """Link distinct fingerprints within ``max_distance`` bits: rows (``column``, hub).

    Fingerprints that share a hub are connected. Those without any partner have no row.
    """
    blocks = max_distance + 1
    width = [64 // blocks + (i < 64 % blocks) for i in range(blocks)]
    fp = F.col(f"`{column}`")
    turned, top = [], 0
    for i, w in enumerate(width):  # rotate block i to the top: its value is the key, the rest the trie
        spun = F.shiftleft(fp, top).bitwiseOR(F.shiftrightunsigned(fp, 64 - top)) if top else fp
        turned.append(F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(spun, 64 - w).alias("value"), spun.alias("spun")))
        top += w
    rows = fingerprints.select(F.explode(F.array(*turned)).alias("t")).select("t.*")
    large = rows.groupBy("block", "value").count().filter(F.col("count") > subtree)
    # a large subtree is cut `cut` bits further down; every pair of child nodes near enough is a unit
    large = large.select("block", "value", F.least(F.ceil(F.log2(F.col("count") / subtree)) + 1, F.lit(12)).cast("int").alias("cut"))
    rows = rows.join(large, ["block", "value"], "left").fillna(0, ["cut"])
    w = F.element_at(F.lit(width), F.col("block") + 1)
    below = F.call_function("shiftleft", F.col("spun"), w)
    child = F.when(F.col("cut") == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", below, 64 - F.col("cut")))
    nodes = F.sequence(F.lit(0).cast("long"), F.call_function("shiftleft", F.lit(1).cast("long"), F.col("cut")) - 1)
    rows = rows.withColumn("child", child).withColumn(
        "other", F.explode(F.filter(nodes, lambda x: F.bit_count(x.bitwiseXOR(F.col("child"))) <= max_distance))
    )
    rows = rows.select(
        F.xxhash64("block", "value", F.least("child", "other"), F.greatest("child", "other")).alias("unit"),
        F.when(F.col("child") == F.col("other"), 2).when(F.col("child") < F.col("other"), 0).otherwise(1).alias("side"),
        "spun",
        "block",
    )
    offset = np.r_[0, np.cumsum(width)]

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, "unit"):
            spun = frame["spun"].to_numpy().view(np.uint64)
            unit, side = frame["unit"].to_numpy(), frame["side"].to_numpy()
            order = np.lexsort((spun, side, unit))
            spun, unit, side, block = spun[order], unit[order], side[order], frame["block"].to_numpy()[order]
            label = trie_components(unit, spun, side, 64, max_distance)
            size = np.bincount(label, minlength=len(label))
            kept = size[label] > 1
            turn = offset[block].astype(np.uint64)
            back = np.where(turn > 0, (spun >> turn) | (spun << ((np.uint64(64) - turn) % np.uint64(64))), spun)
            hub = [f"{u}:{v}" for u, v in zip(unit[kept], spun[label[kept]], strict=True)]
            yield pd.DataFrame({column: back[kept].view(np.int64), "hub": pd.Series(hub, dtype=object)})

    return rows.repartition("unit").sortWithinPartitions("unit").mapInPandas(walk, f"`{column}` long, hub string")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` and the smallest id linked to it.

    Two rows are linked when their fingerprints differ in at most ``max_distance`` bits; groups are
    the connected components. Wordless texts have fingerprint 0 and are linked like any other.
    Repeated rows each get their row. A row without an id joins its group but cannot name it;
    ``component_id`` is null only where no row of the group has an id. Other columns are left out.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "fingerprints")
    with_fingerprint(docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")), shingle=shingle).select(
        "doc_id", "fingerprint"
    ).write.parquet(path)
    marked = spark.read.parquet(path)
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = bipartite_components(fingerprint_links(first, "fingerprint", max_distance), "fingerprint", "hub")
    labelled = first.join(groups, "fingerprint", "left").withColumn("group_id", F.coalesce("group_id", "fingerprint"))
    smallest = labelled.groupBy("group_id").agg(F.min("first").alias("component_id"))
    named = labelled.join(smallest, "group_id").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Rows that repeat an id are one document and leave one row. Rows without an id stay.
    """
    groups = near_duplicate_groups(docs, doc_id, text, shingle, max_distance)
    first = groups.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias(doc_id)).distinct()
    known = docs.filter(F.col(f"`{doc_id}`").isNotNull()).dropDuplicates([doc_id])
    return known.join(first, doc_id, "left_semi").unionByName(docs.filter(F.col(f"`{doc_id}`").isNull()))


def document_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document of the folder's ``documents`` table."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
