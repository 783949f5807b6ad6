"""Approximate nearest neighbours with a tree of clusters.

A bounded sample of the vectors builds the tree by k-means within k-means; every vector then
goes to its nearest leaf. A query walks the tree best bin first: a priority queue holds the
branches not yet taken, closest centre first, until the wanted number of leaves is reached.
That number is calibrated: sampled queries are compared with an exact search of the sample,
and leaves are added until their recall reaches the target. Where those leaves hold few
vectors, the query goes on until it has met as many others as it wants neighbours.

Leaves are searched in blocks of bounded size, so a leaf may hold any part of the vectors.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType

from layerline.llm.words import stored

SAMPLE_VECTORS = 20_000
BRANCHES, LEAF_VECTORS = 8, 150
TARGET_RECALL = 0.97
CALIBRATION_QUERIES = 200
BLOCK_VECTORS = 4096


def _nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T - (centres**2).sum(1) / 2).argmax(1)


class ClusterTree:
    """Centres of a hierarchical k-means; nodes without children are leaves."""

    def __init__(self, sample: np.ndarray, seed: int = 5):
        self.centres: list[np.ndarray | None] = []
        self.children: list[list[int]] = []
        self.leaf: list[int] = []
        self.leaves = 0
        self._grow(sample, np.random.default_rng(seed))

    def _grow(self, vectors: np.ndarray, random: np.random.Generator) -> int:
        node = len(self.children)
        self.centres.append(None)
        self.children.append([])
        self.leaf.append(-1)
        parts = []
        if len(vectors) > LEAF_VECTORS:
            centres = vectors[random.choice(len(vectors), BRANCHES, replace=False)]
            for _ in range(10):
                nearest = _nearest_centre(vectors, centres)
                centres = np.array([vectors[nearest == k].mean(0) if (nearest == k).any() else centres[k] for k in range(BRANCHES)])
            nearest = _nearest_centre(vectors, centres)
            parts = [(centres[k], vectors[nearest == k]) for k in range(BRANCHES) if (nearest == k).any()]
        if len(parts) < 2:  # few vectors, or all of them equal
            self.leaf[node], self.leaves = self.leaves, self.leaves + 1
            return node
        self.centres[node] = np.array([centre for centre, _ in parts])
        self.children[node] = [self._grow(part, random) for _, part in parts]
        return node

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to."""
        out = np.empty(len(vectors), np.int32)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if not self.children[node]:
                out[rows] = self.leaf[node]
            elif len(rows):
                nearest = _nearest_centre(vectors[rows], self.centres[node])
                waiting += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node])]
        return out

    def best_leaves(self, query: np.ndarray, count: int, held: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The first leaves that a search of the closest branch first comes to: ``count``, or
        more until they hold ``least`` vectors, where ``held`` has the number in each leaf."""
        queue, found, met = [(0.0, 0)], [], 0
        while queue and (len(found) < count or met < least):
            _, node = heapq.heappop(queue)
            while self.children[node]:
                distances = ((self.centres[node] - query) ** 2).sum(1)
                order = distances.argsort()
                for k in order[1:]:
                    heapq.heappush(queue, (float(distances[k]), self.children[node][k]))
                node = self.children[node][order[0]]
            found.append(self.leaf[node])
            met += 0 if held is None else int(held[self.leaf[node]])
        return found


def calibrate(tree: ClusterTree, sample: np.ndarray, neighbours: int, target: float = TARGET_RECALL) -> int:
    """Leaves to visit so that sampled queries find the target share of their neighbours."""
    leaf, queries = tree.leaf_of(sample), sample[:: max(1, len(sample) // CALIBRATION_QUERIES)]
    nearest = np.argsort(-(queries @ sample.T), axis=1)[:, : neighbours + 1]
    ranks = np.full((len(queries), tree.leaves), tree.leaves)
    for k, query in enumerate(queries):
        order = tree.best_leaves(query, tree.leaves)
        ranks[k, order] = np.arange(len(order))
    needed = np.sort(np.take_along_axis(ranks, leaf[nearest], 1).ravel())
    return int(needed[min(len(needed) - 1, int(np.ceil(target * len(needed))))]) + 1


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _top(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:count]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with finite, non-zero vectors of the table's most frequent length."""
    sound = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    )
    length = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return sound.where(F.size("embedding") == (length[0]["n"] if length else 0))


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, is_query: str, neighbours: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (inner product) of the nearest vectors
    found for the rows where ``is_query`` holds; ties go to the lower ``vec_id``.

    Rows with a query's own ``vec_id`` aren't among its neighbours. Unusable vectors take no
    part, and an empty table gives an empty result.
    """
    usable = stored(spark, usable_vectors(vectors.select("vec_id", "embedding")), "vectors")
    total = usable.count()
    if not total:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    share = min(1.0, SAMPLE_VECTORS / total)
    lot = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1_000_000))
    sampled = usable.where(lot <= int(share * 1_000_000)).limit(2 * SAMPLE_VECTORS).select("embedding").toArrow()
    sample = _matrix((sampled if sampled.num_rows else usable.limit(1).select("embedding").toArrow())["embedding"].combine_chunks())
    tree = ClusterTree(sample)
    visits = calibrate(tree, sample, neighbours)
    shared = spark.sparkContext.broadcast(tree)

    @arrow_udf(IntegerType())
    def leaf_of(embeddings: pa.Array) -> pa.Array:
        return pa.array(shared.value.leaf_of(_matrix(embeddings)), pa.int32())

    placed = stored(spark, usable.withColumn("leaf", leaf_of("embedding")), "leaves")
    held = np.zeros(tree.leaves, np.int64)
    for row in placed.groupBy("leaf").agg(F.count("*").alias("vectors")).collect():
        held[row.leaf] = row.vectors
    shared_held = spark.sparkContext.broadcast(held)

    @arrow_udf(ArrayType(IntegerType()))
    def leaves_for(embeddings: pa.Array, own: pa.Array) -> pa.Array:
        wanted = zip(_matrix(embeddings), own.to_pylist())
        return pa.array([shared.value.best_leaves(query, visits, shared_held.value, neighbours + rows) for query, rows in wanted], pa.list_(pa.int32()))

    # Rows with the query's own id are no neighbours, so they don't count as vectors met.
    repeated = usable.groupBy("vec_id").agg(F.count("*").alias("_own")).where("_own > 1")
    queries = usable.where(is_query).select("vec_id", "embedding").join(repeated, "vec_id", "left")
    asked = stored(spark, queries.select("vec_id", "embedding", F.explode(leaves_for("embedding", F.coalesce("_own", F.lit(1)))).alias("leaf")), "visits")

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias(name))

    sizes = blocks(placed, "held_blocks").join(blocks(asked, "asked_blocks"), "leaf")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Every row in its own block, once for each block of the other side."""
        return rows.join(sizes, "leaf").select(
            "vec_id", "embedding", F.col("leaf").alias("at"), F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(own[:-1]),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1]),
        )

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        wanted, ids = np.stack(queries["embedding"]).astype(np.float64), candidates["vec_id"].to_numpy()
        known, found = np.stack(candidates["embedding"]).astype(np.float64), []
        for at in range(0, len(wanted), 256):
            rough = wanted[at : at + 256] @ known.T
            for query, query_id, scores in zip(wanted[at : at + 256], queries["vec_id"].to_numpy()[at : at + 256], rough):
                others = np.flatnonzero(ids != query_id)
                if len(others) > neighbours:
                    limit = np.partition(scores[others], -neighbours)[-neighbours]
                    others = others[scores[others] >= limit - 1e-9 * max(1.0, abs(limit))]
                # Equal vectors get equal scores here, which a matrix product doesn't promise.
                exact = (known[others] * query).sum(1)
                best = _top(exact, ids[others], neighbours)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[others][best], "score": exact[best]}))
        return pd.concat(found)

    cell = ("at", "held_block", "asked_block")
    queries, candidates = dealt(asked, "asked_blocks", "held_blocks"), dealt(placed, "held_blocks", "asked_blocks")
    near = queries.groupBy(*cell).cogroup(candidates.groupBy(*cell)).applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return nearest_neighbours(spark, spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id % 20 = 0")
