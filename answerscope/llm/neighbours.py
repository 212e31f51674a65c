"""Nearest neighbours by inner product, over learned partitions.

A sample's neighbour graph is cut into balanced parts that keep neighbours
together. A small classifier learns the part of a vector, so that every vector of
the table can be filed under one part and every query sent to its few most
probable ones, where all vectors are compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NEAREST = 20
PARTS = 16
# Vectors that the partition and the classifier are learned from.
SAMPLE = 6_000
# Share of true neighbours that the probed parts must hold for the sample.
RECALL = 0.96
# Most vectors, and most queries, that one task compares.
BLOCK = 50_000
# Pairs of vectors that are scored at once.
PAIRS = 1 << 14


@dataclass(frozen=True)
class Router:
    """Ranks the parts for a vector: one hidden layer, then a softmax's logits."""

    hidden: np.ndarray
    out: np.ndarray
    probes: int = 1

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-_forward(vectors, self.hidden, self.out)[1], axis=1, kind="stable")


def _unit(vectors: np.ndarray) -> np.ndarray:
    x = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.c_[x * np.sqrt(x.shape[1]), np.ones(len(x))]


def _forward(vectors: np.ndarray, hidden: np.ndarray, out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    h = np.c_[np.maximum(_unit(vectors) @ hidden, 0), np.ones(len(vectors))]
    return h, h @ out


def neighbour_lists(vectors: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other rows of each row."""
    k = min(k, len(vectors) - 1)
    out = np.empty((len(vectors), k), np.int64)
    for at in range(0, len(vectors), 1000):
        near = vectors[at:at + 1000] @ vectors.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        out[at:at + 1000] = np.argpartition(-near, k - 1, axis=1)[:, :k] if k else 0
    return out


def balanced_parts(graph: np.ndarray, parts: int, rounds: int = 20) -> np.ndarray:
    """Equal parts of a neighbour graph with few links between them.

    Breadth-first order gives connected parts to start from. Then rows move,
    those that gain most first, to the part of most neighbours with room.
    """
    n = len(graph)
    order, seen, at = [], np.zeros(n, bool), 0
    for root in range(n):
        if not seen[root]:
            seen[root] = True
            order.append(root)
        while at < len(order):
            new = graph[order[at]][~seen[graph[order[at]]]]
            seen[new] = True
            order.extend(new.tolist())
            at += 1
    part = np.empty(n, np.int64)
    part[order] = np.arange(n) * parts // n
    room = int(np.ceil(n / parts * 1.05))
    for _ in range(rounds):
        links = np.zeros((n, parts))
        for column in graph.T:
            np.add.at(links, (np.arange(n), part[column]), 1)
            np.add.at(links, (column, part), 1)
        size = np.bincount(part, minlength=parts)
        best = links.argmax(axis=1)
        gain = links[np.arange(n), best] - links[np.arange(n), part]
        moved = 0
        for row in np.argsort(-gain, kind="stable")[:(gain > 0).sum()]:
            if size[best[row]] < room:
                size[part[row]] -= 1
                size[best[row]] += 1
                part[row] = best[row]
                moved += 1
        if not moved:
            break
    return part


def fit_router(vectors: np.ndarray, parts: int = PARTS, recall: float = RECALL, width: int = 128,
               rounds: int = 300) -> Router:
    """Learn parts and router from a sample, and how many parts a query must probe."""
    graph = neighbour_lists(vectors, 10)
    parts = max(1, min(parts, len(vectors) // 50))
    part = balanced_parts(graph, parts) if parts > 1 else np.zeros(len(vectors), np.int64)
    # A row's target is its own part and those of its neighbours.
    target = np.eye(parts)[np.c_[part, part[graph]]].mean(axis=1)
    rng = np.random.default_rng(0)
    size = vectors.shape[1] + 1
    weights = [rng.normal(0, size**-0.5, (size, width)), np.zeros((width + 1, parts))]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    unit = _unit(vectors)
    for step in range(1, rounds + 1):
        h, logits = _forward(vectors, *weights)
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (p / p.sum(axis=1, keepdims=True) - target) / len(vectors)
        back = error @ weights[1][:-1].T * (h[:, :-1] > 0)
        for w, m, g in zip(weights, moments, (unit.T @ back, h.T @ error)):
            g = g + 1e-4 * w
            m[0] = 0.9 * m[0] + 0.1 * g
            m[1] = 0.99 * m[1] + 0.01 * g * g
            w -= 0.01 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-9)
    router = Router(*weights)
    ranked = router.ranked(vectors)
    near = ranked[neighbour_lists(vectors, NEAREST), 0]
    place = np.argsort(ranked, axis=1)  # of each part in a query's ranking
    needed = np.take_along_axis(place, near, axis=1)
    held = [(needed < probes).mean() if near.size else 1.0 for probes in range(1, parts + 1)]
    return Router(*weights, probes=next((i for i, r in enumerate(held, 1) if r >= recall), parts))


def _matrix(column) -> np.ndarray:
    return np.array(column.tolist(), np.float64)


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Columns ``id`` and ``v`` (doubles) of the vectors that can be compared."""
    vectors = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    usual = vectors.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.where(F.size("v") == (usual["n"] if usual else 0))


def _sample(vectors: DataFrame, size: int) -> np.ndarray:
    rows = max(vectors.count(), 1)
    # A hash picks about ``size`` rows; only distinct vectors teach the partition anything.
    picked = vectors.where(F.pmod(F.xxhash64("id"), F.lit(rows)) < size).select("v").distinct().toPandas()["v"]
    return _matrix(picked)


def _compare(nearest: int):
    """Scores each query of a group with the group's vectors and keeps the best."""
    columns = ["query", "id", "score"]

    def compare(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({c: [] for c in columns})
        vectors = vectors.sort_values("id")
        ids, v, q = vectors["id"].to_numpy(), _matrix(vectors["v"]), _matrix(queries["v"])
        # Products of a whole block may round equal scores apart, so all within that error of the cut are scored alike.
        error = 4 * v.shape[1] * np.finfo(float).eps * np.linalg.norm(v, axis=1).max()
        keep = min(len(v), nearest)
        found = []
        for at in range(0, len(q), 256):
            part = q[at:at + 256]
            product = part @ v.T
            cut = np.partition(product, len(v) - keep, axis=1)[:, len(v) - keep] - error * np.linalg.norm(part, axis=1)
            row, near = np.nonzero(product >= cut[:, None])
            score = np.concatenate([(part[row[i:i + PAIRS]] * v[near[i:i + PAIRS]]).sum(axis=1)
                                    for i in range(0, len(row), PAIRS)])
            order = np.lexsort((near, -score, row))
            row = row[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < nearest
            found.append((queries["id"].to_numpy()[at:at + 256][row[best]], ids[near[order][best]], score[order][best]))
        return pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*found)))))

    return compare


def nearest_neighbours(rows: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       nearest: int = NEAREST, parts: int = PARTS, recall: float = RECALL) -> DataFrame:
    """The ``nearest`` rows found for each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``score`` is the inner product; ties go to the smaller id. A query never
    finds its own id. Null and zero vectors, those with a null or non-finite
    component, of another length than most, or without an id take no part.
    Every row is filed under one part; ``recall`` sets how many parts a query
    probes. Other columns are ignored.
    """
    all_vectors = _usable(rows, id_col, vector_col)
    asked = _usable(queries, id_col, vector_col)
    empty = "query_id long, rank int, vec_id long, score double"
    sample = _sample(all_vectors, SAMPLE)
    if not len(sample):
        return rows.sparkSession.createDataFrame([], empty)
    router = fit_router(sample, parts, recall)

    # Of equal vectors only the smallest ids can be among a query's nearest, besides its own.
    copy = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    index = all_vectors.withColumn("copy", copy).where(F.col("copy") <= nearest + 1).drop("copy")
    # Equal queries are searched once, under their smallest id.
    first = asked.groupBy("v").agg(F.min("id").alias("id"))

    def routed(vectors: DataFrame, probes: int) -> DataFrame:
        @F.pandas_udf("array<int>")
        def route(column: pd.Series) -> pd.Series:
            return pd.Series(list(router.ranked(_matrix(column))[:, :probes].astype(np.int32)))

        return vectors.withColumn("part", F.explode(route("v")))

    def blocks(vectors: DataFrame) -> int:
        return -(-vectors.count() // BLOCK)

    # Every block of queries meets every block of vectors of its parts.
    row_blocks, query_blocks = max(1, blocks(index)), max(1, blocks(first))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    filed = routed(index, 1).withColumn("rows", deal(row_blocks)).withColumn("asked", every(query_blocks))
    sent = routed(first, router.probes).withColumn("asked", deal(query_blocks)).withColumn("rows", every(row_blocks))
    group = ["part", "rows", "asked"]
    found = sent.groupBy(*group).cogroup(filed.groupBy(*group)).applyInPandas(
        _compare(nearest + 1), "query long, id long, score double")

    order = [F.desc("score"), "id"]
    best = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
    best = best.where(F.col("rank") <= nearest + 1).drop("rank")
    members = asked.join(first.select("v", F.col("id").alias("query")), "v").select("query", F.col("id").alias("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return (
        members.join(best, "query").where("id != query_id").withColumn("rank", rank).where(F.col("rank") <= nearest)
        .select("query_id", "rank", F.col("id").alias("vec_id"), "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(rows, rows.where("vec_id % 20 = 0"))
