"""Exact top-k by integer inner product from an impact-ordered index, one score at a time.

Each block of vectors is an inverted index: for every dimension, the vectors with the
same quantised component form a posting segment. A query takes the segments by
descending impact (its own component times the segment's level), adding to a partial
score for each vector. What the segments not yet taken can still add is bounded, so the
search stops as soon as few other vectors can reach the k-th best; those that can are
scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16384
LEVELS = 256
ROUNDS = 8


def integer_vectors(vectors: DataFrame, scale: int, *kept: str) -> DataFrame:
    """(vec_id, kept columns, x): floor(scale * component) for vectors without null or non-finite components; repeated rows once."""
    whole = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    x = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(whole & F.col("vec_id").isNotNull()).select("vec_id", *kept, x.alias("x")).distinct()


def blocks(rows: DataFrame, name: str, count: int) -> DataFrame:
    """Rows dealt into `count` blocks by a hash of the id, each one packed row: (name, name_ids, name_x)."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    return rows.groupBy(block.alias(name)).agg(F.collect_list("vec_id").alias(f"{name}_ids"), F.collect_list("x").alias(f"{name}_x"))


class ImpactIndex:
    """Posting segments of one block: for each dimension, the rows at each level."""

    def __init__(self, ids: np.ndarray, x: np.ndarray):
        self.ids, self.x = ids, x
        self.width = 2 * int(np.abs(x).max(initial=0)) // LEVELS + 1
        level = (x // self.width).T
        order = np.argsort(level, axis=1, kind="stable")
        self.rows, level = order.ravel(), np.take_along_axis(level, order, 1)
        first = np.ones(level.shape, bool)
        first[:, 1:] = level[:, 1:] != level[:, :-1]
        self.start = np.flatnonzero(first)
        self.size = np.diff(self.start, append=len(self.rows))
        self.dimension, self.least = self.start // max(len(x), 1), level.ravel()[self.start] * self.width

    def top(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors with another id, ties to the smaller id."""
        members = self.possible(query, self.ids == own, k)
        score = self.x[members] @ query
        best = np.lexsort((self.ids[members], -score))[:k]
        return self.ids[members][best], score[best]

    def possible(self, query: np.ndarray, barred: np.ndarray, k: int) -> np.ndarray:
        """Rows that may be among the k best, by taking segments until the rest can't matter.

        The k rows that lead so far are scored exactly. Any other row needs to reach the last of them
        with what it has, `slack` for rounding to levels, and the next segment's impact in each dimension not yet taken.
        """
        others = np.flatnonzero(~barred)
        if len(others) <= k:
            return others
        weight = query[self.dimension]
        slack = int(np.abs(query).sum()) * (self.width - 1)
        impact = weight * self.least + np.minimum(weight, 0) * (self.width - 1)
        highest = impact + np.abs(weight) * (self.width - 1)
        order = np.argsort(-highest, kind="stable")
        taken = np.cumsum(self.size[order])
        cuts = np.searchsorted(taken, taken[-1] * np.arange(1, ROUNDS + 1) // ROUNDS) + 1
        partial, unread = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), len(query))
        for low, high in zip([0, *cuts], cuts):
            segments = order[low:high]
            size = self.size[segments]
            rows = self.rows[np.repeat(self.start[segments] - np.cumsum(size) + size, size) + np.arange(size.sum())]
            np.add.at(partial, rows, np.repeat(impact[segments], size))
            unread -= np.bincount(rows, minlength=len(unread))
            following = highest[order[high]] if high < len(order) else 0
            most = partial[others] + unread[others] * following + slack
            leaders = others[np.argpartition(-most, k - 1)[:k]]
            members = others[most >= (self.x[leaders] @ query).min()]
            if len(members) <= 2 * k:
                break
        return members


def search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best rows of `vectors` for each row of `queries`, both (vec_id, x).

    Rows with the query's own id don't count; of equal scores the smaller vec_id comes first; a vector shorter than the longest is filled up with zeros.
    Every block of queries meets every block of vectors, and only k rows per query and block go on.
    """
    size, asked = vectors.count(), queries.count()
    size, asked = size // BLOCK_ROWS + 1, asked // BLOCK_ROWS + 1
    indexed = blocks(vectors, "block", size).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(asked - 1))))
    asking = blocks(queries, "part", asked).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(size - 1))))
    paired = indexed.join(asking, ["block", "part"])

    def matrix(rows: pa.ListScalar, width: int = 0) -> np.ndarray:
        sizes = rows.values.value_lengths().to_numpy()
        filled = np.arange(max(width, sizes.max(initial=1))) < sizes[:, None]
        out = np.zeros(filled.shape, np.int64)
        out[filled] = rows.values.flatten().to_numpy()
        return out

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, x, query_ids, query_x = (batch.column(c)[row] for c in ("block_ids", "block_x", "part_ids", "part_x"))
                wanted = matrix(query_x)
                index = ImpactIndex(np.array(ids.as_py()), matrix(x, wanted.shape[1]))
                wanted = np.pad(wanted, ((0, 0), (0, index.x.shape[1] - wanted.shape[1])))
                found = [(q, *index.top(v, q, k)) for q, v in zip(query_ids.as_py(), wanted)]
                yield pa.RecordBatch.from_pandas(
                    pd.DataFrame({
                        "query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64),
                        "vec_id": np.concatenate([f[1] for f in found]).astype(np.int64),
                        "score": np.concatenate([f[2] for f in found]).astype(np.int64),
                    }),
                    preserve_index=False,
                )

    found = paired.mapInArrow(search_blocks, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
