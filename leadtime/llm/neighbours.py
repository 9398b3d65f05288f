"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves a sample of the vectors again and again, by planes between
random pairs of them, until the leaves are small.  Every vector is then filed in one leaf of each
tree.  A query walks all trees through one priority queue that always opens
the branch closest to it next, in whichever tree that is, until enough leaves
are open; their vectors are compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadtime.llm.tasks import settled, shuffle_width

#: At most about this many vectors shape the trees; all vectors are filed and searched.
SAMPLE = 20_000
TREES, LEAF = 12, 24
#: A query opens leaves until they hold this many sampled vectors, counted in each tree.
REACH = 12_000


@dataclass
class Tree:
    """Inner nodes first to last: plane, offset, and the children (``~leaf`` for leaves); ``sizes`` of the leaves."""

    planes: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    sizes: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector."""
        at = np.zeros(len(vectors), np.int64) if len(self.planes) else np.full(len(vectors), -1)
        inner = np.flatnonzero(at >= 0)
        while len(inner):
            node = at[inner]
            side = np.einsum("ij,ij->i", vectors[inner], self.planes[node]) > self.offsets[node]
            at[inner] = self.children[node, side.astype(np.int64)]
            inner = inner[at[inner] >= 0]
        return ~at


def grow(sample: np.ndarray, leaf: int, rng: np.random.Generator) -> Tree:
    """One tree over the sample.  Points that no plane parts stay in one leaf."""
    planes, offsets, children, sizes = [], [], [], []
    todo = [(np.arange(len(sample)), -1, 0)]
    while todo:
        own, parent, side = todo.pop()
        plane = None
        for _ in range(3 if len(own) > leaf else 0):
            a, b = sample[rng.choice(own, 2, replace=False)]
            reach = sample[own] @ (a - b)
            middle = float(np.median(reach))
            if 0 < (reach > middle).sum() < len(own):
                plane = a - b
                break
        if plane is None:
            number = ~len(sizes)
            sizes.append(len(own))
        else:
            number = len(planes)
            norm = float(np.linalg.norm(plane))
            planes.append(plane / norm)
            offsets.append(middle / norm)
            children.append([0, 0])
            todo += [(own[reach <= middle], number, 0), (own[reach > middle], number, 1)]
        if parent >= 0:
            children[parent][side] = number
    width = sample.shape[1]
    return Tree(np.array(planes).reshape(-1, width), np.array(offsets), np.array(children, np.int64).reshape(-1, 2), np.array(sizes))


def search(forest: list[Tree], query: np.ndarray, reach: int) -> list[tuple[int, int]]:
    """The (tree, leaf) pairs to look into, closest branches of all trees first."""
    sides = [tree.planes @ query - tree.offsets for tree in forest]
    queue = [(0.0, t, 0 if len(tree.planes) else -1) for t, tree in enumerate(forest)]
    heapq.heapify(queue)
    found, seen = [], 0
    while queue and seen < reach:
        away, t, node = heapq.heappop(queue)
        while node >= 0:
            margin = sides[t][node]
            near, far = (1, 0) if margin > 0 else (0, 1)
            heapq.heappush(queue, (max(away, abs(float(margin))), t, int(forest[t].children[node, far])))
            node = int(forest[t].children[node, near])
        found.append((t, ~node))
        seen += int(forest[t].sizes[~node])
    return found


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(-1, width)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is there, not all zero, and made of finite numbers."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.coalesce(finite, F.lit(False)) & F.exists(column, lambda x: x != 0))


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 10, id_col: str = "vec_id", column: str = "embedding",
            trees: int = TREES, leaf: int = LEAF, reach: int = REACH, sample: int = SAMPLE, seed: int = 7) -> DataFrame:
    """The ``k`` nearest rows found for each query row, by Euclidean distance in double precision.

    Queries are the rows where ``is_query`` holds; every other row is a candidate.  Returns ``query_id``, ``rank``,
    ``vec_id``, ``score``, ties to the smaller id.  Vectors that are null, zero, or hold null or non-finite
    numbers take no part, nor do those of another length than most.  Repeated rows count once.  Of equal vectors only the ``k`` + 1
    smallest ids are filed: no others can be among the nearest.  The trees are shaped by filed rows alone, so
    copies that cannot be found do not use up a search.
    """
    spark, kind = vectors.sparkSession, vectors.schema[column].dataType.simpleString()
    rows = usable(vectors.select(F.col(id_col).alias("vec_id"), F.col(column).alias("v"),
                                 is_query.alias("asks")), "v").where("vec_id is not null")
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sizes = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if sizes is None:
        return empty
    width = sizes["width"]
    rows = rows.where(F.size("v") == width)
    same = Window.partitionBy("h", "v").orderBy("vec_id")
    findable = settled(rows.select("vec_id", "v").distinct().withColumn("h", F.xxhash64("v")).withColumn("n", F.row_number().over(same))
                       .where(F.col("n") <= k + 1).select("vec_id", "v"))
    draw = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    drawn = np.array([r[0] for r in findable.where(draw < sample / findable.count()).select("v").collect()] or [[0.0] * width])
    rng = np.random.default_rng(seed)
    forest = spark.sparkContext.broadcast([grow(drawn, leaf, rng) for _ in range(trees)])
    shares = shuffle_width(spark)

    def share(tree: int, leaves: np.ndarray) -> np.ndarray:
        return (leaves * 1_000_003 + tree * 7919) % shares

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = as_matrix(batch.column(1), width)
            for t, tree in enumerate(forest.value):
                leaves = tree.leaves(values)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(share(t, leaves)), pa.array(leaves * trees + t), batch.column(0), batch.column(1)],
                    names=["share", "leaf", "vec_id", "v"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = as_matrix(batch.column(1), width)
            for i, query in enumerate(values):
                t, leaves = np.array(search(forest.value, query, reach), np.int64).T
                parts = share(t, leaves)
                order = np.argsort(parts, kind="stable")
                edges = np.flatnonzero(np.diff(parts[order])) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts[order][np.concatenate([[0], edges])]),
                     pa.array([x.tolist() for x in np.split((leaves * trees + t)[order], edges)], pa.list_(pa.int64())),
                     batch.column(0).take(pa.array([i] * (len(edges) + 1))), batch.column(1).take(pa.array([i] * (len(edges) + 1)))],
                    names=["share", "leaves", "query_id", "v"])

    def compare(filed: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if filed.num_rows and asked.num_rows:
            leaf_of, ids = np.asarray(filed["leaf"]), np.asarray(filed["vec_id"])
            values = as_matrix(filed["v"].combine_chunks(), width)
            order = np.argsort(leaf_of, kind="stable")
            leaf_of, ids, values = leaf_of[order], ids[order], values[order]
            queries = as_matrix(asked["v"].combine_chunks(), width)
            for own, query, leaves in zip(asked["query_id"].to_pylist(), queries, asked["leaves"].to_pylist(), strict=True):
                starts, ends = np.searchsorted(leaf_of, leaves), np.searchsorted(leaf_of, leaves, "right")
                at = np.concatenate([np.arange(a, b) for a, b in zip(starts, ends, strict=True)])
                at = at[ids[at] != own]
                at = at[np.unique(ids[at], return_index=True)[1]]
                away = np.sqrt(((values[at] - query) ** 2).sum(axis=1))
                best = np.lexsort((ids[at], away))[:k]
                out.extend((own, int(ids[at[b]]), float(away[b])) for b in best)
        query_id, vec_id, score = zip(*out, strict=True) if out else ((), (), ())
        return pa.table({"query_id": pa.array(query_id, pa.int64()), "vec_id": pa.array(vec_id, pa.int64()),
                         "score": pa.array(score, pa.float64())})

    filed = findable.mapInArrow(file, f"share long, leaf long, vec_id long, v {kind}")
    asked = (rows.where("asks").groupBy("vec_id").agg(F.min("v").alias("v"))
             .mapInArrow(ask, f"share long, leaves array<long>, query_id long, v {kind}"))
    found = filed.groupBy("share").cogroup(asked.groupBy("share")).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    best = settled(found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
