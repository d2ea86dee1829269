"""Approximate nearest neighbours by a forest of random-projection trees.

The trees are grown on a bounded sample: every node halves its vectors at the middle between two random
groups of them. All rows are then filed into the trees' leaves. A query walks all trees at once through one
priority queue, which always opens the node with the smallest detour from the query over the whole
forest, until enough rows stand in the leaves reached. The leaves' rows are scored exactly.

Nearness is the inner product. Vectors of different lengths are compared in one more dimension that
brings all of them to the same length, where the largest inner product is the smallest angle.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kauri.llm.storage import stored

#: Rows of one leaf that are scored in one task; larger leaves are split, and their queries sent to each part.
LEAF_PART = 4096


@dataclass(frozen=True)
class Forest:
    """Split planes of all trees; a child below 0 is leaf ``-1 - child``. ``share`` is each leaf's part of the sample, ``tree`` its tree."""

    planes: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    roots: tuple[int, ...]
    share: np.ndarray
    tree: np.ndarray
    longest: float


def _lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more dimension, all of length ``longest``."""
    rest = np.sqrt(np.maximum(0.0, longest**2 - (vectors**2).sum(axis=1)))
    return np.column_stack([vectors, rest])


def grow_forest(sample: np.ndarray, trees: int, leaves: int, longest: float, seed: int = 5) -> Forest:
    """Grow ``trees`` trees of about ``leaves`` leaves each."""
    rng = np.random.default_rng(seed)
    points = _lift(sample, longest)
    planes, offsets, children, share, tree, roots = [], [], [], [], [], []

    def grow(rows: np.ndarray, depth: int) -> int:
        if depth == 0 or len(rows) < 4:
            share.append(len(rows) / max(1, len(points))), tree.append(len(roots))
            return -len(share)
        two = rng.permutation(rows)[: 2 * min(16, len(rows) // 2)]
        plane = points[two[::2]].mean(axis=0) - points[two[1::2]].mean(axis=0)
        plane /= np.linalg.norm(plane) or 1.0
        side = points[rows] @ plane
        offset = float(np.median(side))
        left, right = rows[side <= offset], rows[side > offset]
        if not len(left) or not len(right):
            share.append(len(rows) / max(1, len(points))), tree.append(len(roots))
            return -len(share)
        node = len(planes)
        planes.append(plane), offsets.append(offset), children.append([0, 0])
        children[node] = [grow(left, depth - 1), grow(right, depth - 1)]
        return node

    depth = max(0, int(np.ceil(np.log2(max(1, leaves)))))
    for _ in range(trees):
        roots.append(grow(np.arange(len(points)), depth))
    width = sample.shape[1] + 1
    return Forest(np.array(planes).reshape(-1, width), np.array(offsets), np.array(children, np.int64).reshape(-1, 2), tuple(roots), np.array(share), np.array(tree), longest)


def leaves_of(forest: Forest, vectors: np.ndarray) -> np.ndarray:
    """The leaf of every vector in every tree: one column per tree."""
    points = _lift(vectors, forest.longest)
    out = np.empty((len(points), len(forest.roots)), np.int64)
    for tree, root in enumerate(forest.roots):
        node = np.full(len(points), root)
        while (inner := np.flatnonzero(node >= 0)).size:
            at = node[inner]
            right = np.einsum("ij,ij->i", points[inner], forest.planes[at]) > forest.offsets[at]
            node[inner] = forest.children[at, right.astype(int)]
        out[:, tree] = -1 - node
    return out


def search_forest(forest: Forest, vector: np.ndarray, share: float, least: float = 0.0) -> list[int]:
    """Leaves to look into, best first, until they hold ``share`` of all rows in each tree on average, and ``least`` of them in one tree.

    One queue serves all trees. A node's detour is the largest distance by which the query misses a
    split plane on the way there. A query has no length of its own, so its extra dimension is 0.
    """
    query = np.append(vector, 0.0)
    margins = forest.planes @ (query * (forest.longest / (np.linalg.norm(vector) or 1.0))) - forest.offsets if len(forest.planes) else np.zeros(0)
    queue = [(0.0, root) for root in forest.roots]
    heapq.heapify(queue)
    found, reached = [], np.zeros(len(forest.roots))
    while queue and (reached.sum() < share * len(reached) or reached.max() < least - 1e-9):
        detour, node = heapq.heappop(queue)
        if node < 0:
            found.append(-1 - node)
            reached[forest.tree[-1 - node]] += forest.share[-1 - node]
            continue
        margin, (left, right) = margins[node], forest.children[node]
        heapq.heappush(queue, (max(detour, margin), int(left)))
        heapq.heappush(queue, (max(detour, -margin), int(right)))
    return found


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of rows with an id whose vector is not null or zero and has only finite parts."""
    vector = F.transform("embedding", lambda x: x.cast("double"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", vector.alias("vector")).filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).filter(~bad & F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(vectors: DataFrame, every: int = 20, k: int = 20, trees: int = 4, leaves: int = 64, share: float = 0.35, max_sample: int = 20_000) -> DataFrame:
    """The ``k`` nearest rows of every query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Queries are the rows whose ``vec_id`` is divisible by ``every``; candidates are all other rows. ``score`` is
    the exact inner product; ties go to the smaller id. The forest is grown on about ``max_sample`` vectors and
    files every row. ``share`` is the part of each tree that a query looks through: more finds more.

    Equal vectors are filed once with their ``k`` + 1 smallest ids, which is all that any result can hold.
    Vectors that are null, zero or hold a null or non-finite part take no part, nor do rows without an id or with another number of
    parts than most. Repeated ids are separate candidates, but a query's own id is never in its result.
    """
    rows = usable(vectors)
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    spark, empty = vectors.sparkSession, "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], empty)
    rows = rows.filter(F.size("vector") == sizes[0])
    first_ids = Window.partitionBy("vector").orderBy("vec_id")
    ranked = rows.withColumn("place", F.row_number().over(first_ids)).filter(F.col("place") <= k + 1)
    distinct = stored(ranked.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("key", F.xxhash64("vector")), "neighbour-vectors")
    wanted = stored(rows.filter(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), F.xxhash64("vector").alias("key"), "vector"), "neighbour-queries")

    count = distinct.count()
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest = distinct.agg(F.max(length)).first()[0]
    chosen = distinct.filter(F.pmod("key", F.lit(1 << 20)) < int(min(1.0, max_sample / count) * (1 << 20))).select("vector").toPandas()["vector"]
    sample = np.stack(chosen.to_list()) if len(chosen) else np.zeros((0, sizes[0]))
    forest = spark.sparkContext.broadcast(grow_forest(sample, trees, leaves, longest))
    parts = max(1, round(count / leaves / LEAF_PART))
    least = min(1.0, (k + 1) / count)  # no query ends with fewer than k rows beside its own while there are more

    def file_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = leaves_of(forest.value, _matrix(batch["vector"]))
                for tree in range(leaf.shape[1]):
                    yield pa.RecordBatch.from_pydict({"leaf": leaf[:, tree], "part": np.abs(batch["key"].to_numpy()) % parts, "key": batch["key"], "vector": batch["vector"]})

    def send_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, vector in enumerate(_matrix(batch["vector"]) if batch.num_rows else ()):
                leaf = np.repeat(search_forest(forest.value, vector, share, least), parts)
                if len(leaf):
                    same = pa.array(np.full(len(leaf), row))
                    yield pa.RecordBatch.from_pydict({"leaf": leaf, "part": np.arange(len(leaf)) % parts, "key": batch["key"].take(same), "vector": batch["vector"].take(same)})

    def score(queries: pd.DataFrame, filed: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(filed):
            return pd.DataFrame({"query": [], "found": [], "score": []}).astype({"query": "int64", "found": "int64"})
        keys, candidates = filed["key"].to_numpy(), np.stack(filed["vector"].to_list())
        asked, most, out = np.stack(queries["vector"].to_list()), min(k + 1, len(filed)), []
        for first in range(0, len(asked), 256):
            scores = asked[first : first + 256] @ candidates.T
            least = np.partition(scores, len(keys) - most, axis=1)[:, len(keys) - most]
            row, column = np.nonzero(scores >= least[:, None] - 1e-12 * abs(least[:, None]))
            out.append(pd.DataFrame({"query": queries["key"].to_numpy()[first + row], "found": keys[column], "score": scores[row, column]}))
        return pd.concat(out)

    filed = distinct.select("key", "vector").mapInArrow(file_rows, "leaf long, part long, key long, vector array<double>")
    asked = wanted.select("key", "vector").dropDuplicates(["key"]).mapInArrow(send_queries, "leaf long, part long, key long, vector array<double>")
    pairs = asked.groupBy("leaf", "part").cogroup(filed.groupBy("leaf", "part")).applyInPandas(score, "query long, found long, score double")
    pairs = pairs.groupBy("query", "found").agg(F.max("score").alias("score"))
    close = pairs.join(distinct.select(F.col("key").alias("found"), "ids"), "found").select("query", "score", F.explode("ids").alias("vec_id"))
    order = [F.desc("score"), F.col("vec_id")]
    best = close.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).filter(F.col("rank") <= k + 1)
    answers = wanted.select("query_id", F.col("key").alias("query")).join(best.drop("rank"), "query").filter("vec_id <> query_id")
    last = answers.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).filter(F.col("rank") <= k)
    return last.select("query_id", "rank", "vec_id", "score")
