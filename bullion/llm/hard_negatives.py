"""Hard negatives: vectors of another label that are nearly as close to an anchor as its positives are.

Vectors are dealt into blocks, and each block is indexed once by a tree. A node has several split
points, and each vector goes with the nearest one. For every split point the node knows the range
of its distances to the vectors of each sibling subtree. A query asks for scores within a window,
which is a ring of distances around it. A subtree whose range can't meet the ring, seen
from any of the split points, is left out. What remains is compared exactly in the leaves.

Scores are inner products, so all vectors get one more component that makes them equally long:
the distance to a query then depends on the score alone.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bullion.session import materialize

BLOCK_ROWS = 16384
QUERY_ROWS = 4096
SPLITS, LEAF_ROWS = 8, 128
NONE = np.iinfo(np.int64).min

QUERY = "anchor_id long, positive_id long, label long, x array<long>, low long, high long"


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows, in floating point (which is faster) where that is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**53 else a @ b.T


class RangeTree:
    """Multiway hyperplane tree over one block. Every subtree is a run of rows; `nodes` says where it begins and ends."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray):
        norms = np.einsum("ij,ij->i", x.astype(float), x.astype(float))
        self.radius = norms.max(initial=0.0)
        lifted = np.column_stack([x, np.sqrt(self.radius - norms)]).astype(float)
        random, order = np.random.default_rng(5), np.arange(len(x))
        splits, spans, children, waiting = [], [], [], [(0, len(x), -1, 0)]
        while waiting:
            start, stop, parent, place = waiting.pop()
            rows = order[start:stop]
            chosen = self.far_apart(lifted, random.choice(rows, min(len(rows), 8 * SPLITS), replace=False)) if len(rows) > LEAF_ROWS else []
            if len(chosen) < 2:
                continue
            away = distances(lifted[rows], lifted[chosen])
            nearest = away.argmin(1)
            by_child = np.argsort(nearest, kind="stable")
            order[start:stop] = rows[by_child]
            ends = start + np.cumsum(np.bincount(nearest, minlength=SPLITS))
            begins = np.append(start, ends[:-1])
            span = np.full((2, SPLITS, SPLITS), np.inf)
            for child in range(SPLITS):
                if (members := away[nearest == child]).size:
                    span[0, : len(chosen), child], span[1, : len(chosen), child] = members.min(0), members.max(0)
                    waiting.append((begins[child], ends[child], len(splits), child))
            if parent >= 0:
                children[parent][place, 2] = len(splits)
            splits.append(np.pad(chosen, (0, SPLITS - len(chosen)), mode="edge"))
            span[:, len(chosen) :] = span[:, len(chosen) - 1 : len(chosen)]
            spans.append(span)
            children.append(np.column_stack([begins, ends, np.full(SPLITS, -1)]))
        self.ids, self.labels, self.x = ids[order], labels[order], x[order]
        place_of = np.argsort(order)
        self.splits = place_of[np.array(splits, np.int64).reshape(-1, SPLITS)]
        self.spans = np.array(spans).reshape(-1, 2, SPLITS, SPLITS)
        self.children = np.array(children, np.int64).reshape(-1, SPLITS, 3)

    @staticmethod
    def far_apart(lifted: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Up to SPLITS different rows, each as far as possible from those before."""
        chosen, away = [rows[0]], distances(lifted[rows], lifted[rows[:1]])[:, 0]
        while len(chosen) < SPLITS and away.max() > 1e-9:
            chosen.append(rows[away.argmax()])
            away = np.minimum(away, distances(lifted[rows], lifted[chosen[-1:]])[:, 0])
        return np.array(chosen)

    def save(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def load(cls, data: bytes) -> RangeTree:
        tree = cls.__new__(cls)
        vars(tree).update(np.load(io.BytesIO(data)))
        return tree

    def best(self, own: np.ndarray, label: np.ndarray, query: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same: bool) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids and scores of the k best rows of the same or of another label in each query's window, and how many were compared."""
        ids, scores, compared = np.full((len(query), k), NONE), np.full((len(query), k), NONE), 0
        length = np.einsum("ij,ij->i", query.astype(float), query.astype(float)) + self.radius
        slack = 1e-6 * (1 + np.sqrt(length))
        distance = lambda score: np.sqrt(np.maximum(length - 2 * score.astype(float), 0))
        near = distance(high) - slack
        waiting = [(0, len(self.ids), 0 if len(self.splits) else -1, np.arange(len(query)), np.zeros(len(query)))]
        while waiting:
            start, stop, node, asking, least = waiting.pop()
            far = distance(np.maximum(low, scores[:, -1])) + slack
            asking = asking[least <= far[asking]]
            if not len(asking) or start == stop:
                continue
            if node < 0:
                compared += len(asking) * int(stop - start)
                self.compare(slice(start, stop), asking, (own, label, query, low, high, same), ids, scores)
                continue
            points = self.splits[node]
            away = np.sqrt(np.maximum(length[asking, None] - 2.0 * product(query[asking], self.x[points]), 0))[:, :, None]
            nearest, farthest = self.spans[node]
            least, most = np.maximum(away - farthest, nearest - away).max(1), (away + farthest).min(1)
            # The subtree with the closest split points is searched first, as it is taken off the stack last in.
            for child in np.argsort(-away[:, :, 0].mean(0)):
                start, stop, below = self.children[node, child]
                if stop > start:
                    open_ = (least[:, child] <= far[asking]) & (most[:, child] >= near[asking])
                    waiting.append((start, stop, below, asking[open_], least[open_, child]))
        return ids, scores, compared

    def compare(self, rows: slice, asking: np.ndarray, wanted: tuple, ids: np.ndarray, scores: np.ndarray) -> None:
        """Puts the rows among the best of each asking query, ties to the smaller id."""
        own, label, query, low, high, same = (x[asking] if isinstance(x, np.ndarray) else x for x in wanted)
        found = product(query, self.x[rows])
        fits = ((label[:, None] == self.labels[rows]) == same) & (own[:, None] != self.ids[rows]) & (found >= low[:, None]) & (found <= high[:, None])
        better = np.flatnonzero((fits & (found >= scores[asking, -1:])).any(1))
        asking = asking[better]
        all_scores = np.concatenate([scores[asking], np.where(fits, found, NONE)[better]], 1)
        all_ids = np.concatenate([ids[asking], np.broadcast_to(self.ids[rows], found.shape)[better]], 1)
        first = np.lexsort((all_ids, ~all_scores))[:, : scores.shape[1]]
        ids[asking], scores[asking] = np.take_along_axis(all_ids, first, 1), np.take_along_axis(all_scores, first, 1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", a, a)[:, None] + np.einsum("ij,ij->i", b, b) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def matrix(rows: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Lists of numbers as rows of one length, filled up with zeros."""
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    sizes = rows.value_lengths().to_numpy(zero_copy_only=False)
    filled = np.arange(max(width, sizes.max(initial=1))) < sizes[:, None]
    out = np.zeros(filled.shape, np.int64)
    out[filled] = rows.flatten().to_numpy()
    return out


def build_index(vectors: DataFrame) -> tuple[DataFrame, int]:
    """(block, tree) for (vec_id, label, x), each tree over about BLOCK_ROWS vectors; and the number of blocks."""
    count = vectors.count() // BLOCK_ROWS + 1

    def build(key: tuple, group: pa.Table) -> pa.Table:
        tree = RangeTree(group.column("vec_id").to_numpy(), group.column("label").to_numpy(), matrix(group.column("x")))
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "tree": pa.array([tree.save()], pa.binary())})

    block = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias("block")
    dealt = vectors.select(block, "vec_id", F.col("label").cast("long").alias("label"), "x")
    return materialize(dealt.groupBy("block").applyInArrow(build, "block int, tree binary")), count


def search(index: DataFrame, blocks: int, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """(anchor_id, positive_id, vec_id, score, rank): the k best matches of each query of the form QUERY in all blocks.

    Each part of the queries meets each block in a task of its own, and at most k rows per query leave it.
    """
    parts = queries.count() // QUERY_ROWS + 1

    def find(trees: pa.Table, asked: pa.Table) -> pa.Table:
        found = {"anchor_id": [], "positive_id": [], "vec_id": [], "score": []}
        if trees.num_rows and asked.num_rows:
            tree = RangeTree.load(trees.column("tree")[0].as_py())
            x = matrix(asked.column("x"), tree.x.shape[1])
            tree.x = np.pad(tree.x, ((0, 0), (0, x.shape[1] - tree.x.shape[1])))
            own, positive, label, low, high = (asked.column(c).to_numpy() for c in ("anchor_id", "positive_id", "label", "low", "high"))
            ids, scores, _ = tree.best(own, label, x, low, high, k, same_label)
            query, place = np.nonzero(scores != NONE)
            found = {"anchor_id": own[query], "positive_id": positive[query], "vec_id": ids[query, place], "score": scores[query, place]}
        return pa.table({name: pa.array(x, pa.int64()) for name, x in found.items()})

    trees = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    part = F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(parts)).cast("int")
    asked = queries.withColumn("part", part).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = trees.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(find, "anchor_id long, positive_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """The best vectors of other labels for each anchor and each of its positives.

    `vectors` has vec_id, label and x, a list of integers; rows where one is null don't count, and
    of several rows with one id the smallest does. Scores are inner products with the anchor, ties go to
    the smaller id. An anchor's positives are its best other vectors of the same label. Negatives score
    between `least` and `most` per cent of the positive. Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    whole = vectors.where("vec_id is not null and label is not null and x is not null")
    rows = materialize(whole.groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row")).select("vec_id", "row.label", "row.x"))
    index, blocks = build_index(rows)
    anchors = rows.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), F.col("label").cast("long").alias("label"), "x")
    everything = (F.lit(-(2**62)).alias("low"), F.lit(2**62).alias("high"))
    found = search(index, blocks, anchors.select("anchor_id", F.lit(0).cast("long").alias("positive_id"), "label", "x", *everything), positives, True)
    found = materialize(found.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    low, high = F.expr(f"ceil({least} * positive_score / 100)"), F.expr(f"floor({most} * positive_score / 100)")
    windows = found.join(anchors, "anchor_id").select("anchor_id", "positive_id", "label", "x", low.alias("low"), high.alias("high")).where("low <= high")
    best = search(index, blocks, windows, negatives, False).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    return best.join(found, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
