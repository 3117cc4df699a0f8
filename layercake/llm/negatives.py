"""Hard negatives: rows of another label that score nearly as high against an anchor as its positives.

Scores are inner products. To find an anchor's best candidates without scoring all of them, anchors are
clustered by direction, and the anchors of a cluster share one list. For a candidate at angle ``c`` to
the cluster's centre, no anchor within the angle ``r`` of the centre can score more than

    |anchor| * |candidate| * cos(max(0, c - r))

The list is sorted by this bound once. Every anchor of the cluster walks down the list until the bound
proves that no later candidate can enter its results.

Each task holds a block of candidates and sorts it for one cluster after the other. What the blocks
find is merged per anchor. Anchors come in groups of limited size, so a task never holds all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.session import fresh_path

#: Bytes of anchors sent to the tasks at a time, and of candidates that one list holds.
GROUP_BYTES, LIST_BYTES = 32 << 20, 32 << 20
#: Anchors in a cluster on average, and anchors at most that the cluster centres are fitted on.
CLUSTER_ANCHORS, SAMPLE = 64, 5_000
#: Candidates that a walk scores in its first step, and in its longest; each step doubles.
STEP, LONGEST_STEP = 256, 4096
LOWEST, HIGHEST = -(1 << 62), 1 << 62


def centres_of(vectors: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """``count`` unit vectors that the directions of ``vectors`` gather around (spherical k-means)."""
    unit = _unit(vectors)
    centres = unit[np.linspace(0, len(unit) - 1, min(count, len(unit))).astype(int)]
    for _ in range(rounds):
        nearest = (unit @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        centres = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 0, _unit(sums), centres)
    return centres


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors, by floating point where it is exact."""
    largest = float(np.linalg.norm(a, axis=1).max(initial=0)) * float(np.linalg.norm(b, axis=1).max(initial=0))
    if largest < 1 << 52:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    if largest > HIGHEST:
        raise OverflowError("a score does not fit 64 bits")
    return a.astype(np.int64) @ b.T.astype(np.int64)


@dataclass
class Rows:
    """Vectors with their ids and labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def __getitem__(self, at: np.ndarray) -> Rows:
        return Rows(self.ids[at], self.labels[at], self.vectors[at])


@dataclass
class Best:
    """The ``k`` best candidates of each window so far: highest scores first, ties by smaller id."""

    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def none(cls, windows: int, k: int) -> Best:
        return cls(np.full((windows, k), LOWEST), np.full((windows, k), np.iinfo(np.int64).max))

    def add(self, window: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take new candidates of single windows into account."""
        which = np.unique(window)
        k = self.ids.shape[1]
        window = np.r_[np.repeat(which, k), window]
        scores, ids = np.r_[self.scores[which].ravel(), scores], np.r_[self.ids[which].ravel(), ids]
        order = np.lexsort((ids, -scores, window))
        window, scores, ids = window[order], scores[order], ids[order]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        first = rank < k
        self.scores[window[first], rank[first]] = scores[first]
        self.ids[window[first], rank[first]] = ids[first]


@dataclass
class Cluster:
    """Anchors that share a list, and their windows: ``owner`` is the place of each window's anchor."""

    anchors: Rows
    centre: np.ndarray
    owner: np.ndarray
    low: np.ndarray
    high: np.ndarray
    number: np.ndarray


def walk(cluster: Cluster, found: Best, rows: Rows, same_label: bool) -> int:
    """Walk a cluster's list over a block of candidates; returns how many scores it took.

    Each window takes scores from its low to its high end, of candidates with the anchor's label or with
    another one. ``found`` holds the best of earlier blocks and gets those of this one.
    """
    anchors, owner, low, high = cluster.anchors, cluster.owner, cluster.low, cluster.high
    length = np.linalg.norm(rows.vectors, axis=1)
    reach = np.arccos(np.clip(_unit(anchors.vectors) @ cluster.centre, -1, 1)).max(initial=0.0)
    angle = np.arccos(np.clip(_unit(rows.vectors) @ cluster.centre, -1, 1))
    # a zero vector has no direction: as an anchor it scores 0 with all, as a candidate with all anchors
    bound = length * np.cos(np.maximum(angle - reach - 1e-7, 0))
    order = np.argsort(-bound)
    bound, rows = bound[order], rows[order]
    size = np.linalg.norm(anchors.vectors, axis=1)
    going, at, step, scored = np.arange(len(owner)), 0, STEP, 0
    while at < len(rows.ids) and len(going):
        part = rows[np.arange(at, min(at + step, len(rows.ids)))]
        members, which = np.unique(owner[going], return_inverse=True)
        scores = _scores(anchors.vectors[members], part.vectors)
        scored += scores.size
        fit = (anchors.labels[members, None] == part.labels) == same_label
        fit &= anchors.ids[members, None] != part.ids
        worst, last = found.scores[going, -1], found.ids[going, -1]
        mine = scores[which]
        enters = fit[which] & (mine >= np.maximum(low[going], worst)[:, None]) & (mine <= high[going, None])
        enters &= (mine > worst[:, None]) | (part.ids < last[:, None])
        w, c = np.nonzero(enters)
        if len(w):
            found.add(going[w], mine[w, c], part.ids[c])
        at += step
        step = min(2 * step, LONGEST_STEP)
        if at < len(rows.ids):  # later candidates score below `most`; equal scores may still win by their id
            most = size[owner[going]] * bound[at] * (1 + np.sign(bound[at]) * 1e-9) + 1e-6
            going = going[most >= np.maximum(low[going], found.scores[going, -1])]
    return scored


def best_in_windows(candidates: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best candidates for every window of every anchor: ``anchor_id``, ``window`` and ``best``.

    ``candidates`` has ``id``, ``label`` and ``vector``; ``anchors`` has the arrays ``low`` and ``high``
    too, the ranges of scores that count. Windows are numbered from 0. Candidates have the anchor's label
    or another one. An anchor is no candidate of its own.
    """
    spark = anchors.sparkSession
    first = anchors.select(F.size("vector")).first()
    row_bytes = 8 * (first[0] if first else 1)
    groups = 1 + anchors.count() * row_bytes // GROUP_BYTES
    at_a_time = max(1_000, LIST_BYTES // row_bytes)
    grouped = anchors.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))
    out = []
    for group in range(groups):
        frame = grouped.filter(F.col("group") == group).toArrow().to_pandas()
        sent = spark.sparkContext.broadcast(_clusters(frame) if len(frame) else [])

        def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            best = [Best.none(len(c.owner), k) for c in sent.value]
            for rows in _blocks(batches, at_a_time):
                for cluster, found in zip(sent.value, best, strict=True):
                    walk(cluster, found, rows, same_label)
            for cluster, found in zip(sent.value, best, strict=True):
                w, rank = np.nonzero(found.scores > LOWEST)
                ids = cluster.anchors.ids[cluster.owner[w]]
                yield pd.DataFrame({"anchor_id": ids, "window": cluster.number[w], "score": found.scores[w, rank], "id": found.ids[w, rank]})

        path = fresh_path(spark, "best-in-windows")
        _top(candidates.mapInPandas(search, "anchor_id long, window int, score long, id long"), k).write.parquet(path)
        sent.destroy()
        out.append(path)
    return spark.read.parquet(*out)


def _top(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of what all blocks found; each task sends at most ``k`` rows of a window."""
    each = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("down"), "id")))
    best = F.transform(F.slice(each, 1, k), lambda x: F.struct((-x["down"]).alias("score"), x["id"].alias("id")))
    return found.groupBy("anchor_id", "window").agg(best.alias("best"))


def _clusters(frame: pd.DataFrame) -> list[Cluster]:
    """Clusters of a group of anchors; those with very many members are cut into several."""
    vectors = np.stack(frame["vector"].to_numpy()).astype(np.int64)
    anchors = Rows(frame["id"].to_numpy(np.int64), frame["label"].to_numpy(np.int64), vectors)
    centres = centres_of(vectors[:: -(-len(frame) // SAMPLE)].astype(float), -(-len(frame) // CLUSTER_ANCHORS))
    nearest = (_unit(vectors.astype(float)) @ centres.T).argmax(1)
    out = []
    for number in np.unique(nearest):
        every = np.flatnonzero(nearest == number)
        for members in np.split(every, range(4 * CLUSTER_ANCHORS, len(every), 4 * CLUSTER_ANCHORS)):
            low, high = frame["low"].iloc[members], frame["high"].iloc[members]
            sizes = low.map(len).to_numpy()
            owner = np.repeat(np.arange(len(members)), sizes)
            which = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            out.append(Cluster(anchors[members], centres[number], owner, np.concatenate(low.tolist()), np.concatenate(high.tolist()), which))
    return out


def _blocks(batches: Iterator[pd.DataFrame], at_a_time: int) -> Iterator[Rows]:
    """Candidates in blocks of at least ``at_a_time`` rows, but for the last."""
    held, rows = [], 0

    def block() -> Rows:
        frame = pd.concat(held)
        return Rows(frame["id"].to_numpy(), frame["label"].to_numpy(), np.stack(frame["vector"].to_numpy()).astype(np.int64))

    for batch in batches:
        if len(batch):
            held.append(batch)
            rows += len(batch)
        if rows >= at_a_time:
            yield block()
            held, rows = [], 0
    if held:
        yield block()


def _hundredth(x: Column) -> Column:
    """A whole number divided by 100, rounded down."""
    return F.call_function("div", x - F.pmod(x, F.lit(100)), F.lit(100))


def hard_negatives(
    rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100
) -> DataFrame:
    """Mine negatives for the rows that ``anchor`` selects; ``rows`` has ``id``, ``label`` and ``vector`` of whole numbers.

    An anchor's positives are its ``positives`` best other rows of the same label. For each, the
    ``negatives`` best rows of another label are returned whose score is between ``least_percent`` and
    ``most_percent`` of the positive's. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. Ties go to the smaller id. An anchor
    without positives, and a positive without such negatives, have no row.

    Rows with a null id, label or vector, or a vector of another length than most, take no part. An id
    counts once: of different rows with the same id, the one with the smallest label and vector counts.
    Other columns are left out.
    """
    rows = rows.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"))
    rows = rows.dropna().filter(F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    path = fresh_path(rows.sparkSession, "vectors")
    rows.write.parquet(path)
    rows = rows.sparkSession.read.parquet(path)
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.filter(F.size("vector") == (usual["size"] if usual else 0))
    anchors = rows.filter(anchor)

    every = anchors.withColumns({"low": F.array(F.lit(LOWEST + 1)), "high": F.array(F.lit(HIGHEST))})
    near = best_in_windows(rows, every, positives, same_label=True).select("anchor_id", F.col("best").alias("positives"))
    # whole scores s with least_percent * positive <= 100 * s <= most_percent * positive
    windows = near.select(
        F.col("anchor_id").alias("id"),
        F.transform("positives", lambda p: -_hundredth(-p["score"] * least_percent)).alias("low"),
        F.transform("positives", lambda p: _hundredth(p["score"] * most_percent)).alias("high"),
    )
    found = best_in_windows(rows, anchors.join(windows, "id"), negatives, same_label=False)
    told = found.join(near, "anchor_id").select("anchor_id", F.get("positives", "window").alias("p"), F.posexplode("best").alias("at", "n"))
    return told.select(
        "anchor_id",
        F.col("p.id").alias("positive_id"),
        (F.col("at") + 1).cast("int").alias("rank"),
        F.col("n.id").alias("negative_id"),
        F.col("p.score").alias("positive_score"),
        F.col("n.score").alias("negative_score"),
    )


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector of the folder's ``embeddings`` table.

    Labels are topics 0 to 9. Every seventh vector is taken for one of the next topic, so that close
    vectors differ in label and there is something to mine. Entries count in steps of 1/256.
    """
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").filter(finite)
    rows = rows.select(F.col("vec_id").alias("id"), label.alias("label"), F.transform(entries, lambda c: F.floor(c * 256)).alias("vector"))
    return hard_negatives(rows, anchor=F.col("id") % 100 == 0)
