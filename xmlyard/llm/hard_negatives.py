"""Hard negatives: rows of another label that come close to an anchor's positives.

All vectors are packed into the pages of an R-tree by sort-tile-recursive order.
The least and greatest value of each coordinate in a page bound the inner product
of an anchor with anything inside. So a search opens the most promising page
first and skips pages that lie outside the scores asked for or strictly below the
worst result it would keep.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, ship_package

#: Vectors in a page, and pages or boxes in a box above them.
PAGE, FANOUT = 512, 16
#: Numbers that a task holds of the tree, and of the anchors, at once.
HELD = 4_000_000
#: Fewer vectors than this are not worth a task of their own.
LEAST_ROWS = 1_000

PAGES = "part int, page int, ids binary, labels binary, vectors binary"
FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def whole_numbers(vectors: np.ndarray, scale: float) -> np.ndarray:
    return np.floor(vectors.astype(np.float64) * scale).astype(np.int64)


def tiles(vectors: np.ndarray, rows: np.ndarray, axes: np.ndarray) -> Iterator[np.ndarray]:
    """``rows`` in pages: sorted by the first axis and cut into slabs, each of
    which is sorted by the next axis, and so on."""
    pages = -(-len(rows) // PAGE)
    if pages <= 1:
        yield rows
        return
    slabs = int(np.ceil(pages ** (1 / len(axes)))) if len(axes) > 1 else pages
    size = PAGE * -(-pages // slabs)
    rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")]
    for at in range(0, len(rows), size):
        yield from tiles(vectors, rows[at : at + size], axes[1:])


def usable(vectors: DataFrame, key: str, label: str, vector: str) -> DataFrame:
    """``id, label, vector`` of the rows that have all three and only finite numbers."""
    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"), F.col(f"`{vector}`").alias("vector"))
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return rows.filter("id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0").filter(F.forall("vector", number))


def pack(rows: DataFrame, dims: int, parts: int, scale: float) -> DataFrame:
    """The pages of the tree. Ranges of the first coordinate are dealt out to
    ``parts`` tasks, which tile them by the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        ids, labels = (np.concatenate([b.column(i).to_numpy() for b in batches]) for i in (0, 1))
        vectors = np.concatenate([b.column(2).flatten().to_numpy() for b in batches]).reshape(-1, dims)
        part, vectors = batches[0].column(3)[0].as_py(), whole_numbers(vectors, scale)
        widest = np.argsort(-vectors.std(axis=0), kind="stable")
        for page, at in enumerate(tiles(vectors, np.arange(len(ids)), widest)):
            held = vectors[at].astype(np.min_scalar_type(-int(np.abs(vectors[at]).max()) - 1))
            stored = [part, page, ids[at].tobytes(), labels[at].tobytes(), held.tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(stored, (pa.int32(), pa.int32(), *[pa.binary()] * 3))], names=["part", "page", "ids", "labels", "vectors"])

    ranges = rows.repartitionByRange(parts, F.get("vector", F.lit(0)), "id").withColumn("part", F.spark_partition_id())
    return ranges.mapInArrow(run, PAGES)


class Tree:
    """A part's pages and the boxes above them, level by level up to one root."""

    def __init__(self, pages: pd.DataFrame, dims: int):
        pages = pages.sort_values("page")
        self.ids = [np.frombuffer(b, np.int64) for b in pages["ids"]]
        self.labels = [np.frombuffer(b, np.int64) for b in pages["labels"]]
        self.vectors = [
            np.frombuffer(b, f"i{len(b) // (len(ids) * dims)}").reshape(-1, dims) for b, ids in zip(pages["vectors"], self.ids)
        ]
        low, high = (np.array([f(v, axis=0) for v in self.vectors], np.int64) for f in (np.min, np.max))
        self.low, self.high = [low], [high]
        while len(low) > 1:
            cuts = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)
            self.low.append(low)
            self.high.append(high)

    def bounds(self, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per level the least and greatest inner product of each anchor with
        anything in each box."""
        up, down = np.maximum(anchors, 0).T, np.minimum(anchors, 0).T
        return [((low @ up + high @ down).T, (high @ up + low @ down).T) for low, high in zip(self.low, self.high)]

    def exact(self, anchors: np.ndarray) -> np.ndarray:
        """``anchors`` as floating numbers, which multiply faster, if no inner
        product can outgrow those that they hold exactly."""
        largest = max(int(np.abs(self.low[-1]).max()), int(np.abs(self.high[-1]).max()))
        safe = largest * int(np.abs(anchors).max()) * anchors.shape[1] < 2**53
        kind = np.float64 if safe else np.int64
        self.vectors, self.low, self.high = ([v.astype(kind) for v in vs] for vs in (self.vectors, self.low, self.high))
        return anchors.astype(kind)


class Best:
    """The first ``k`` rows with a score from ``low`` to ``high``: higher scores
    come first, then smaller ids."""

    def __init__(self, k: int, low: int, high: int):
        self.k, self.low, self.high = k, low, high
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def wants(self, least: float, greatest: float) -> bool:
        return greatest >= self.low and least <= self.high

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fit = np.flatnonzero((scores >= self.low) & (scores <= self.high))
        if len(fit):
            ids, scores = np.r_[self.ids, ids[fit]], np.r_[self.scores, scores[fit].astype(np.int64)]
            first = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[first], scores[first]
            if len(first) == self.k:
                self.low = self.scores[-1]  # ties may still have smaller ids


def best_first(tree: Tree, bounds: list, n: int, anchor: np.ndarray, allowed, wanted: list[Best]) -> None:
    """Fill ``wanted`` for the ``n``-th anchor. ``allowed`` tells which rows of a
    page take part."""
    top = len(bounds) - 1
    queue = [(-bounds[top][1][n, 0], top, 0)]
    while queue:
        greatest, level, box = heapq.heappop(queue)
        if -greatest < min(w.low for w in wanted):
            return  # all boxes left are below the worst of every list
        if not any(w.wants(bounds[level][0][n, box], -greatest) for w in wanted):
            continue
        if level:
            inside = range(box * FANOUT, min((box + 1) * FANOUT, bounds[level - 1][1].shape[1]))
            for child in inside:
                heapq.heappush(queue, (-bounds[level - 1][1][n, child], level - 1, child))
            continue
        rows = np.flatnonzero(allowed(box))
        scores = (tree.vectors[box] @ anchor)[rows]
        for w in wanted:
            w.add(tree.ids[box][rows], scores)


def search(pages: DataFrame, anchors: DataFrame, dims: int, scale: float, k: int, same_label: bool) -> DataFrame:
    """The first ``k`` rows for every anchor and each of its ``ranges`` of
    scores (``positive_id, positive_score, low, high``).

    Anchors are cut into blocks, and every block meets every part of the tree in
    a task of its own, which holds a bounded number of both. The results of the
    parts are merged for each anchor and range.
    """
    parts = (pages.agg(F.max("part")).first()[0] or 0) + 1
    blocks = 1 + anchors.count() * dims // HELD

    def meet(key, pages: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(pages) and len(anchors):
            tree, vectors = Tree(pages, dims), whole_numbers(np.stack(anchors["vector"]), scale)
            vectors = tree.exact(vectors)
            bounds = tree.bounds(vectors)
            for n, (me, label, ranges) in enumerate(zip(anchors["id"], anchors["label"], anchors["ranges"])):
                if same_label:
                    allowed = lambda page: (tree.labels[page] == label) & (tree.ids[page] != me)
                else:
                    allowed = lambda page: tree.labels[page] != label
                wanted = [Best(k, r["low"], r["high"]) for r in ranges]
                best_first(tree, bounds, n, vectors[n], allowed, wanted)
                found += [(me, r["positive_id"], r["positive_score"], i, s) for r, w in zip(ranges, wanted) for i, s in zip(w.ids.tolist(), w.scores.tolist())]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "id", "score"], dtype="int64")

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = pages.withColumn("block", every(blocks)).groupBy("part", "block")
    right = anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("part", every(parts)).groupBy("part", "block")
    found = left.cogroup(right).applyInPandas(meet, FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine(
    vectors: DataFrame, anchor: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
    scale: float = 256.0, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score`` for the rows where ``anchor`` holds.

    A score is the inner product of two vectors whose numbers are multiplied by
    ``scale`` and rounded down. An anchor's positives are the first rows of its
    label but itself, and each positive's negatives the first rows of other
    labels that score from ``least_percent`` to ``most_percent`` of it; equal
    scores are ordered by id. Scores must fit into 64 bits.

    Rows without id or label, and vectors with a NULL or non-finite number, take
    no part, nor do vectors shorter than the longest. Ids should be unique: of
    several anchors with one id the least counts, and repeated rows are found as
    often as they stand there. Anchors without positives, and positives without
    negatives, give no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = usable(vectors.withColumn("__anchor", anchor), key, label, vector)
    n, dims = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    rows = rows.filter(F.size("vector") == dims)
    parts = max(1 + n * dims // HELD, min(spark.sparkContext.defaultParallelism, 1 + n // LEAST_ROWS))
    pages = materialize(pack(rows, dims, parts, scale))
    chosen = usable(vectors.filter(anchor), key, label, vector).filter(F.size("vector") == dims)
    anchors = materialize(chosen.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))

    span = lambda i, score, low, high: F.struct(i.alias("positive_id"), score.alias("positive_score"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    all_scores = span(F.lit(0).cast("long"), F.lit(0).cast("long"), F.lit(-(2**63)), F.lit(2**63 - 1))
    near = search(pages, anchors.withColumn("ranges", F.array(all_scores)), dims, scale, positives, True)
    score, share = F.col("score"), lambda percent: F.col("score").cast("decimal(20,0)") * percent / 100
    ranges = near.select("anchor_id", "rank", span(F.col("id"), score, F.ceil(share(least_percent)), F.floor(share(most_percent))).alias("range"))
    ranges = materialize(ranges.filter("range.low <= range.high").groupBy("anchor_id").agg(F.collect_list("range").alias("ranges")))
    asking = anchors.join(ranges, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    found = search(pages, asking, dims, scale, negatives, False)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
