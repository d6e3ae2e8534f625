"""Nearest vectors by cosine, found through a forest of random-projection trees.

Every tree cuts the space again and again by the plane between two random
vectors. A search walks all trees at once with one priority queue: it always
goes on in the branch, of whichever tree, whose plane the query is nearest to,
until it has met enough leaves. All vectors of those leaves are then compared with the query
exactly.

A search meets a fixed share of all leaves. Where the nearest vectors are clearly
nearer than the rest, a small share finds them; where they are hardly nearer, as
in random data, only a large one does.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarifflow.llm.tables import read, sample_by_hash, stored

# The trees are fitted to so many vectors at most; all vectors are indexed.
SAMPLE = 20_000
TREES = 6
LEAF = 256
SHARE = 0.2
# Vectors that a task holds at a time.
ROWS = 16_384


class Tree(NamedTuple):
    """Inner nodes: a plane, its offset and two children. A child below zero is
    the leaf ``-1 - child``."""
    planes: np.ndarray
    offsets: np.ndarray
    children: np.ndarray


def grown(sample: np.ndarray, leaf: int, rng: np.random.Generator) -> Tree:
    """A tree over unit vectors, halved until ``leaf`` of them or fewer are left."""
    planes, offsets, children = [], [], []
    leaves = 0
    todo = [(np.arange(len(sample)), None)]
    while todo:
        rows, parent = todo.pop()
        plane = None
        if len(rows) > leaf:
            a, b = sample[rng.choice(rows, 2, replace=False)]
            plane = a - b
        if plane is None or not plane.any():
            here, leaves = -1 - leaves, leaves + 1
        else:
            here = len(planes)
            side = sample[rows] @ plane
            middle = np.median(side)
            planes.append(plane / np.linalg.norm(plane))
            offsets.append(middle / np.linalg.norm(plane))
            children.append([0, 0])
            above = side > middle
            todo += [(rows[~above], (here, 0)), (rows[above], (here, 1))]
        if parent:
            children[parent[0]][parent[1]] = here
    width = sample.shape[1]
    return Tree(np.array(planes, np.float32).reshape(-1, width), np.array(offsets, np.float32),
                np.array(children, np.int64).reshape(-1, 2))


def leaves_of(tree: Tree, unit: np.ndarray) -> np.ndarray:
    """The leaf of each unit vector."""
    at = np.zeros(len(unit), np.int64) if len(tree.planes) else np.full(len(unit), -1)
    while (inner := np.flatnonzero(at >= 0)).size:
        node = at[inner]
        side = np.einsum("ij,ij->i", unit[inner], tree.planes[node]) > tree.offsets[node]
        at[inner] = tree.children[node, side.astype(int)]
    return -1 - at


def best_leaves(forest: list[Tree], query: np.ndarray, most: int) -> list[tuple[int, int]]:
    """``(tree, leaf)`` of the ``most`` leaves that the shared queue meets first."""
    sides = [tree.planes @ query - tree.offsets for tree in forest]
    queue = [(0.0, t, 0 if len(tree.planes) else -1) for t, tree in enumerate(forest)]
    found = []
    while queue and len(found) < most:
        away, t, node = heapq.heappop(queue)
        while node >= 0:
            side = sides[t][node]
            near = int(side > 0)
            heapq.heappush(queue, (max(away, abs(float(side))), t,
                                   int(forest[t].children[node, 1 - near])))
            node = int(forest[t].children[node, near])
        found.append((t, -1 - node))
    return found


def units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``(id, vector)`` without vectors that are null or zero, hold a null or
    non-finite component, or differ in length from most others."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    found = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector")).where(
        F.col(vector).isNotNull() & ~F.coalesce(bad, F.lit(True))
        & F.exists(vector, lambda x: x != 0))
    length = found.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.where(F.size("vector") == (length["n"] if length else 0))


def fitted(vectors: DataFrame, n: int, trees: int = TREES, seed: int = 0) -> list[Tree]:
    """A forest for ``n`` vectors, fitted to ``SAMPLE`` of them at most."""
    rows = sample_by_hash(vectors, n, SAMPLE, "id", seed).toPandas()
    sample, rng = units(np.stack(rows["vector"])), np.random.default_rng(seed)
    leaf = max(8, LEAF * len(sample) // n)
    return [grown(sample, leaf, rng) for _ in range(trees)]


class Part:
    """The vectors of neighbouring leaves of one tree."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values("id", ignore_index=True)
        self.ids = rows["id"].to_numpy()
        self.vectors = np.stack(rows["vector"]).astype(np.float64)
        self.lengths = np.sqrt((self.vectors * self.vectors).sum(1))
        self.members = rows.groupby("leaf").indices

    def nearest(self, queries: pd.DataFrame, k: int) -> pd.DataFrame:
        """``(query_id, vec_id, score)``: the ``k`` best for each query among the
        vectors in the leaves that its search met, ties to the smaller id."""
        out = {"query_id": [], "vec_id": [], "score": []}
        for query in queries.itertuples():
            met = [self.members[leaf] for leaf in query.leaves if leaf in self.members]
            near = np.sort(np.concatenate(met)) if met else np.empty(0, int)
            near = near[self.ids[near] != query.id]
            own = query.vector.astype(np.float64)
            score = (self.vectors[near] * own).sum(1) / (
                self.lengths[near] * np.sqrt((own * own).sum()))
            best = np.argsort(-score, kind="stable")[:k]
            out["query_id"] += [query.id] * len(best)
            out["vec_id"] += self.ids[near[best]].tolist()
            out["score"] += score[best].tolist()
        return pd.DataFrame(out).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"})


def compared(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Compare the queries of every part with its vectors. The rows of a part follow one
    another, its vectors first, so only the vectors of one part are held at a time
    and any number of queries can stream past them."""
    place, held, part = None, [], None
    for rows in batches:
        for here, group in rows.groupby(["tree", "part"], sort=False):
            if here != place:
                place, held, part = here, [], None
            is_query = group["leaf"] < 0
            if not is_query.all():
                held.append(group.loc[~is_query, ["id", "vector", "leaf"]])
            if is_query.any() and (held or part):
                if part is None:
                    part, held = Part(pd.concat(held)), []
                yield part.nearest(group[is_query], k)


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5, share: float = SHARE) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query ``(id, vector)`` the
    ``k`` vectors ``(id, vector)`` of largest cosine that the search found,
    itself left out, equal scores by id. Fewer if there are fewer.

    Of equal vectors only the ``k + 1`` with the smallest ids can be among the
    ``k`` nearest of anything, so the others are not compared.
    """
    spark = vectors.sparkSession
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = stored(vectors.withColumn("_n", F.row_number().over(copies))
                      .where(F.col("_n") <= k + 1).drop("_n"), "distinct-vectors")
    n = distinct.count()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    trees = fitted(distinct, n)
    leaves = [len(tree.planes) + 1 for tree in trees]
    most = max(len(trees), int(np.ceil(share * sum(leaves))))
    together = max(1, ROWS * leaves[0] // n)
    forest = spark.sparkContext.broadcast(trees)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                unit = units(np.stack(rows["vector"]))
                for t, tree in enumerate(forest.value):
                    leaf = leaves_of(tree, unit)
                    yield rows.assign(tree=t, part=leaf // together, leaf=leaf, leaves=None)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for i, v in zip(rows["id"], rows["vector"]):
                met = {}
                for tree, leaf in best_leaves(forest.value, units(v[None])[0], most):
                    met.setdefault((tree, leaf // together), []).append(leaf)
                found += [(i, v, *place, -1, each) for place, each in met.items()]
            yield pd.DataFrame(found, columns=["id", "vector", "tree", "part", "leaf", "leaves"])

    placed = (f"id long, vector {dict(distinct.dtypes)['vector']}, tree int, part long, leaf long, "
              "leaves array<long>")
    found = (distinct.mapInPandas(index, placed).unionByName(queries.mapInPandas(search, placed))
             .repartition("tree", "part")
             .sortWithinPartitions("tree", "part", F.col("leaf") < 0)
             .mapInPandas(lambda batches: compared(batches, k),
                          "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one in ``embeddings``."""
    vectors = usable(read(spark, root, "embeddings"), "vec_id", "embedding")
    return nearest(vectors.where("id % 50 = 0"), vectors)
