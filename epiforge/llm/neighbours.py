"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

Trees are fitted on a bounded sample and index every vector. A query walks all trees at once: one priority
queue holds the unvisited branches of the whole forest, ordered by the squared distances to the splits
that part them from the query, until enough leaves are open. Only the vectors of these leaves are compared, exactly, with the query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiforge.session import materialize


@dataclass(frozen=True)
class Tree:
    """Split ``i`` sends vectors whose product with its normal exceeds the threshold to ``children[i, 1]``; ~n is leaf n."""

    normals: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        node = np.zeros(len(vectors), int)
        while (inner := np.flatnonzero(node >= 0)).size:
            at = node[inner]
            side = np.einsum("ij,ij->i", vectors[inner], self.normals[at]) > self.thresholds[at]
            node[inner] = self.children[at, side.astype(int)]
        return ~node


def grow_tree(sample: np.ndarray, leaf_size: int, random: np.random.Generator) -> Tree:
    """Split at the median along the line between two random vectors, until leaves hold at most ``leaf_size``."""
    normals, thresholds, children, leaves = [], [], [], 0
    waiting = [(np.arange(len(sample)), None, 0)]
    while waiting:
        rows, parent, side = waiting.pop()
        right = None
        if len(rows) > leaf_size or parent is None:
            for _ in range(5):  # identical vectors cannot be split
                a, b = sample[random.choice(rows, 2)]
                along = sample[rows] @ (a - b)
                middle = np.median(along)
                right = along > middle
                if 0 < right.sum() < len(rows):
                    break
            else:
                right = right if parent is None else None
        if right is None:
            node, leaves = ~leaves, leaves + 1
        else:
            node = len(normals)
            length = np.linalg.norm(a - b) or 1.0
            normals.append((a - b) / length)
            thresholds.append(middle / length)
            children.append([0, 0])
            waiting += [(rows[right], node, 1), (rows[~right], node, 0)]
        if parent is not None:
            children[parent][side] = node
    return Tree(np.array(normals), np.array(thresholds), np.array(children))


def search_leaves(forest: list[Tree], query: np.ndarray, count: int) -> list[tuple[int, int]]:
    """The ``count`` most promising (tree, leaf) pairs of the whole forest, through one priority queue."""
    sides = [tree.normals @ query - tree.thresholds for tree in forest]
    queue = [(0.0, t, 0) for t in range(len(forest))]
    found = []
    while queue and len(found) < count:
        far, t, node = heapq.heappop(queue)
        while node >= 0:
            margin, (left, right) = sides[t][node], forest[t].children[node].tolist()
            near, other = (right, left) if margin > 0 else (left, right)
            heapq.heappush(queue, (far + margin * margin, t, other))
            node = near
        found.append((t, ~node))
    return found


def _usable(vector: str) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def nearest(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding", trees: int = 4,
            leaves: int = 112, sample_size: int = 20_000, leaf_size: int = 256, cell: int = 512) -> DataFrame:
    """The ``k`` vectors found with the largest inner product for each query: ``query_id, rank, vec_id, score``.

    ``queries`` has the columns of ``vectors``. Ranks run from 1, ties go to the smaller id, and a query never finds its own id. Vectors that are null,
    zero or hold a null or non-finite component take no part, nor do rows without id; rows repeated under one id
    count once. All other vectors need one length. Empty tables give an empty result; other columns are ignored.

    The trees are fitted on at most ``sample_size`` vectors, chosen by a hash of their id; every vector is indexed. ``leaves``
    are visited for each query. Leaves with many vectors or queries are worked off in cells of about ``cell`` of each.
    """
    def clean(table: DataFrame) -> DataFrame:
        kept = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        return kept.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & _usable("vector"))

    base, asked = clean(vectors), clean(queries)
    sample = [row.vector for row in base.orderBy(F.xxhash64("id"), "id").limit(sample_size).collect()]
    schema = "query_id long, vec_id long, score double"
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample, width, random = np.array(sample), len(sample[0]), np.random.default_rng(42)
    forest = [grow_tree(sample, leaf_size, random) for _ in range(trees)]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.stack([t << 32 | tree.leaves(_matrix(batch.column(1), width)) for t, tree in enumerate(forest)], axis=1)
            yield batch.append_column("places", pa.array(list(found), pa.list_(pa.int64())))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[t << 32 | leaf for t, leaf in search_leaves(forest, query, leaves)] for query in _matrix(batch.column(1), width)]
            yield batch.append_column("places", pa.array(found, pa.list_(pa.int64())))

    placed = f"id long, vector {base.schema['vector'].dataType.simpleString()}, places array<long>"
    indexed, visits = materialize(base.mapInArrow(index, placed)), materialize(asked.mapInArrow(visit, placed))

    def parts(table: DataFrame) -> DataFrame:
        """Cells that a leaf needs for one side; one row per leaf of the forest at most."""
        return table.select(F.explode("places").alias("place")).groupBy("place").agg(F.ceil(F.count(F.lit(1)) / cell).alias("parts"))

    grid = materialize(parts(indexed).withColumnRenamed("parts", "rows").join(parts(visits).withColumnRenamed("parts", "columns"), "place"))

    def spread(table: DataFrame, own: str, other: str) -> DataFrame:
        """Each vector in one stripe of its leaf's grid, met by all stripes of the other side."""
        cells = table.select("id", "vector", F.explode("places").alias("place")).join(F.broadcast(grid), "place")
        stripe = F.pmod(F.xxhash64("id"), F.col(own)).alias(own)
        return cells.select("id", "vector", "place", stripe, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other))

    def compare(data: pa.Table, query: pa.Table) -> pa.Table:
        ids, query_ids = data["id"].to_numpy(), query["id"].to_numpy()
        out = []
        if len(ids) and len(query_ids):
            matrix = _matrix(data["vector"], width)
            repeated = len(np.unique(ids)) < len(ids)
            for query_id, vector in zip(query_ids, _matrix(query["vector"], width)):
                scores = np.einsum("ij,j->i", matrix, vector)  # the same sum for equal vectors, so ties are exact
                best = np.lexsort((ids, -scores))
                best = best[ids[best] != query_id]
                if repeated:  # only the best row of an id counts, or its copies would push others out
                    best = best[np.sort(np.unique(ids[best], return_index=True)[1])]
                best = best[:k]
                out.append((np.full(len(best), query_id), ids[best], scores[best]))
        columns = [np.concatenate(part) for part in zip(*out)] or [np.array([], int), np.array([], int), np.array([])]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys = ["place", "rows", "columns"]
    found = spread(indexed, "rows", "columns").groupBy(*keys).cogroup(spread(visits, "columns", "rows").groupBy(*keys)).applyInArrow(compare, schema)
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
