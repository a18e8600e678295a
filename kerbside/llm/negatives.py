"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

A row's score is the inner product of its scaled, whole-numbered vector with the anchor's.
An anchor's positives are the rows of its own label with the highest scores.  For each of them, its hard
negatives are the best rows of other labels whose score lies in a window below the
positive's, so that they are hard but hardly mislabelled.

Anchors meet all rows, block by block.  The anchors of a block are joined by a minimum spanning
tree that starts at the origin, where every score is 0.  A score changes along an edge by at most
the edge's length times the row's norm.  So scores known at a parent bound those at
its children, and only rows whose bounds overlap what the child still looks for are scored anew.
Bounds that were not rescored are carried on and widen with each edge.  How much this saves depends on how
near anchors lie to each other; results are exact in any case.

Each block is one pass over the rows.  Tasks keep a few best rows for each anchor, whatever they read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.session import checkpoint_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# Least and most score of a negative, in percent of the positive's.
LEAST_PERCENT = 50
MOST_PERCENT = 95
BLOCK_ANCHORS = 4_096
_ROWS_AT_ONCE = 4_096
_FOUND = "anchor_id long, target_id long, id long, score long"


@dataclass
class Tree:
    """Anchors in the order of a walk, each after its parent, and their distances to it.

    The walk enters a parent's largest branch last, when the parent's bounds are no longer
    needed, so that few of them are held at once however deep the tree is.
    """

    order: np.ndarray
    parents: np.ndarray
    edges: np.ndarray


def spanning_tree(vectors: np.ndarray) -> Tree:
    """The minimum spanning tree of the origin and all ``vectors``, by Prim's method.

    Parent -1 is the origin.
    """
    n = len(vectors)
    squares = (vectors ** 2).sum(1)
    nearest, parents, joined = squares.copy(), np.full(n, -1), np.zeros(n, bool)
    edges, added = np.zeros(n), []
    for _ in range(n):
        new = int(np.argmin(np.where(joined, np.inf, nearest)))
        joined[new] = True
        edges[new] = np.sqrt(max(nearest[new], 0))
        added.append(new)
        distance = squares + squares[new] - 2 * (vectors @ vectors[new])
        closer = ~joined & (distance < nearest)
        nearest[closer], parents[closer] = distance[closer], new
    size = np.ones(n + 1, np.int64)
    for k in reversed(added):
        size[parents[k]] += size[k]
    children: dict[int, list[int]] = {}
    for k in sorted(added, key=lambda k: -size[k]):
        children.setdefault(int(parents[k]), []).append(k)
    order, waiting = [], children.pop(-1, [])
    while waiting:
        order.append(waiting.pop())
        waiting += children.pop(order[-1], [])
    return Tree(np.array(order, np.int64), parents, edges)


@dataclass
class Targets:
    """What is looked for: the ``most`` best rows of each target, with scores from ``low`` to ``high``.

    Target t belongs to anchor ``anchor[t]``; those of one anchor stand in a row.
    """

    anchor: np.ndarray
    ids: np.ndarray
    low: np.ndarray
    high: np.ndarray
    most: int
    same_label: bool


class Search:
    """The best rows so far for every target, while rows stream by."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, tree: Tree, targets: Targets):
        self.ids, self.labels, self.vectors, self.tree, self.targets = ids, labels, vectors, tree, targets
        self.first = np.searchsorted(targets.anchor, np.arange(len(ids) + 1))
        self.low = targets.low.astype(float)
        self.best: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0), np.empty(0, np.int64))] * len(targets.anchor)
        #: Inner products taken, of all that there are.
        self.scored = self.possible = 0

    def read(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Look at more rows, a few thousand at once."""
        norms = np.sqrt((vectors ** 2).sum(1))
        children = np.bincount(self.tree.parents[self.tree.parents >= 0], minlength=len(self.ids))
        bounds = {-1: (np.zeros(len(ids)), np.zeros(len(ids)))}
        for k in self.tree.order.tolist():
            parent = int(self.tree.parents[k])
            score, spread = bounds[parent]
            spread = spread + self.tree.edges[k] * norms
            if parent >= 0:
                children[parent] -= 1
                if not children[parent]:
                    del bounds[parent]
            own = slice(self.first[k], self.first[k + 1])
            rows = np.empty(0, np.int64)
            if own.start < own.stop:
                # Half a point is more than what rounding can shift whole-numbered scores by.
                slack = spread * (1 + 1e-9) + 0.5
                fits = (score + slack >= self.low[own].min()) & (score - slack <= self.targets.high[own].max())
                fits &= (labels == self.labels[k]) == self.targets.same_label
                if self.targets.same_label:
                    fits &= ids != self.ids[k]
                rows = np.flatnonzero(fits)
            self.possible += len(ids)
            self.scored += len(rows)
            exact = vectors[rows] @ self.vectors[k]
            if children[k]:
                score = score.copy()
                score[rows], spread[rows] = exact, 0
                bounds[k] = score, spread
            for t in range(own.start, own.stop):
                self._keep(t, exact, ids[rows])

    def _keep(self, t: int, scores: np.ndarray, ids: np.ndarray) -> None:
        most = self.targets.most
        inside = np.flatnonzero((scores >= self.low[t]) & (scores <= self.targets.high[t]))
        if not len(inside):
            return
        if len(inside) > most:
            least = np.partition(scores[inside], len(inside) - most)[len(inside) - most]
            inside = inside[scores[inside] >= least]
        scores = np.concatenate([self.best[t][0], scores[inside]])
        ids = np.concatenate([self.best[t][1], ids[inside]])
        kept = np.lexsort((ids, -scores))[:most]
        self.best[t] = scores[kept], ids[kept]
        if len(kept) == most:
            self.low[t] = scores[kept[-1]]

    def found(self) -> pa.RecordBatch:
        sizes = [len(ids) for _, ids in self.best]
        scores = np.concatenate([np.empty(0), *(s for s, _ in self.best)])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.ids[self.targets.anchor], sizes)), pa.array(np.repeat(self.targets.ids, sizes)),
             pa.array(np.concatenate([np.empty(0, np.int64), *(i for _, i in self.best)])), pa.array(scores.astype(np.int64))],
            ["anchor_id", "target_id", "id", "score"])


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def scaled_rows(rows: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, label, vector) of the rows that take part, with vectors scaled down to whole numbers.

    Rows with a null id or label, or without a finite value in every place, don't.  Of rows that
    share an id, the least counts; of vectors of several lengths, those of the most common one.
    """
    value = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale))
    finite = F.forall(F.col(vector_col).cast("array<double>"), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False)))
            .groupBy(F.col(id_col).cast("long").alias("id"))
            .agg(F.min(F.struct(F.col(label_col).cast("long").alias("label"), value.alias("vector"))).alias("row"))
            .select("id", "row.label", "row.vector"))


def _searched(rows: DataFrame, block: tuple, targets: Targets) -> DataFrame:
    """The best rows of each target over all of ``rows``: (anchor_id, target_id, id, score, rank)."""
    shared = rows.sparkSession.sparkContext.broadcast((*block, targets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(*shared.value)
        for batch in batches:
            for at in range(0, len(batch), _ROWS_AT_ONCE):
                part = batch.slice(at, _ROWS_AT_ONCE)
                search.read(part.column(0).to_numpy(), part.column(1).to_numpy(), _vectors(part.column(2)))
        yield search.found()

    best = Window.partitionBy("anchor_id", "target_id").orderBy(F.desc("score"), "id")
    return (rows.select("id", "label", "vector").mapInArrow(run, _FOUND)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= targets.most))


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", scale: int = SCALE, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT,
                   block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``is_anchor`` is a condition on the column ``id``.  Equal scores go by the smaller id.  A positive without
    rows in its window gives no row, and so does an anchor alone with its label.  See ``scaled_rows``
    for rows that take no part.  Scores are exact up to 2**53.  An empty table gives an empty result.
    """
    spark = rows.sparkSession
    work = f"{checkpoint_dir(spark)}/negatives-{uuid.uuid4().hex}"
    scaled_rows(rows, id_col, label_col, vector_col, scale).write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").head()
    if lengths:
        rows = rows.where(F.size("vector") == lengths.length)
    anchors = rows.where(is_anchor)
    blocks = max(1, -(-anchors.count() // block_anchors))
    for number in range(blocks):
        # About ``block_anchors`` rows, which bounds what the driver holds and sends.
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).orderBy("id").toArrow().combine_chunks()
        ids, labels = own["id"].to_numpy(), own["label"].to_numpy()
        vectors = _vectors(own["vector"].combine_chunks()) if len(ids) else np.empty((0, 0))
        block = ids, labels, vectors, spanning_tree(vectors)
        every = np.arange(len(ids))
        near = _searched(rows, block, Targets(every, ids, np.full(len(ids), -np.inf), np.full(len(ids), np.inf),
                                              positives, same_label=True))
        found = near.select("anchor_id", "id", "score").orderBy("anchor_id", "rank").toArrow()
        scores = found["score"].to_numpy()
        windows = Targets(np.searchsorted(ids, found["anchor_id"].to_numpy()), found["id"].to_numpy(),
                          -(-least_percent * scores // 100), most_percent * scores // 100, negatives, same_label=False)
        positive = spark.createDataFrame(found.rename_columns(["anchor_id", "positive_id", "positive_score"]))
        (_searched(rows, block, windows).withColumnsRenamed({"target_id": "positive_id", "id": "negative_id", "score": "negative_score"})
         .join(F.broadcast(positive), ["anchor_id", "positive_id"])
         .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
         .write.parquet(f"{work}/found/block={number}"))
    return spark.read.parquet(f"{work}/found").drop("block")
