"""Nearest neighbours through learned partitions.

A nearest-neighbour graph over a bounded sample is cut into parts of equal size that keep neighbours together. A small
softmax classifier learns the part of a vector; it files every row under its most probable part, and sends a query to
the most probable parts until they hold ``REACH`` of the probability. Within a part, queries and rows meet in blocks, a
block pair keeps each query's best rows, and the best of all blocks are ranked by exact distance.

The sample (``SAMPLE`` rows, in hash order) bounds the graph and the classifier only; every row is filed and searched.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.llm.common import read_table, stored

SAMPLE = 4000
PARTS = 16
GRAPH_NEIGHBOURS = 15
REACH = 0.92
RIDGE = 1e-2
NEIGHBOURS = 10
QUERY_STEP = 100  # rows whose id is divisible by it are the queries
BLOCK_ROWS = 8000
BLOCK_QUERIES = 1000


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def neighbour_graph(vectors: np.ndarray, neighbours: int = GRAPH_NEIGHBOURS) -> np.ndarray:
    """Indices of the nearest other vectors of every vector."""
    k = min(neighbours, len(vectors) - 1)
    out = np.zeros((len(vectors), max(k, 0)), np.int64)
    for start in range(0, len(vectors) if k > 0 else 0, 500):
        distance = squared_distances(vectors[start : start + 500], vectors)
        distance[np.arange(len(distance)), np.arange(start, start + len(distance))] = np.inf
        out[start : start + 500] = np.argpartition(distance, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(graph: np.ndarray, parts: int, rounds: int = 20) -> np.ndarray:
    """Cut the graph into parts of at most 5 % above equal size with few neighbours across.

    Parts grow along the graph from the first free node; then nodes move to the part of most of their neighbours while
    that has room.
    """
    size = len(graph)
    room = int(np.ceil(1.05 * size / parts))
    part = np.full(size, -1)
    free, current = 0, 0
    while free < size:
        waiting, taken = [free], 0
        while taken < room and free < size:
            if not waiting:
                waiting.append(free)
            node = waiting.pop(0)
            if part[node] < 0:
                part[node] = current
                taken += 1
                waiting.extend(n for n in graph[node] if part[n] < 0)
            while free < size and part[free] >= 0:
                free += 1
        current += 1
    filled = np.bincount(part, minlength=parts)
    for _ in range(rounds):
        moved = 0
        for node in range(size):
            votes = np.bincount(part[graph[node]], minlength=parts)
            votes[(filled >= room) & (np.arange(parts) != part[node])] = -1
            best = int(votes.argmax())
            if votes[best] > votes[part[node]]:
                filled[part[node]] -= 1
                filled[best] += 1
                part[node] = best
                moved += 1
        if moved < size / 200:
            break
    return part


class PartClassifier:
    """Softmax regression from a vector to the parts of its neighbours, trained by full-batch gradient steps."""

    def __init__(self, vectors: np.ndarray, target: np.ndarray, steps: int = 300) -> None:
        self.mean, self.scale = vectors.mean(0), vectors.std() or 1.0
        x = self.inputs(vectors)
        self.weights = np.zeros((x.shape[1], target.shape[1]))
        speed = np.zeros_like(self.weights)
        for _ in range(steps):
            slope = x.T @ (self.softmax(x) - target) / len(x) + RIDGE * self.weights
            speed = 0.9 * speed - 0.5 * slope
            self.weights += speed

    def inputs(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([(vectors - self.mean) / self.scale, np.ones(len(vectors))])

    def softmax(self, x: np.ndarray) -> np.ndarray:
        score = x @ self.weights
        score = np.exp(score - score.max(1, keepdims=True))
        return score / score.sum(1, keepdims=True)

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        return self.softmax(self.inputs(vectors))


def usable(rows: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite numbers that are not all zero, in double precision."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    zero = F.forall("embedding", lambda x: x == 0)
    rows = rows.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
    return rows.filter(~bad & ~zero).select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("embedding")
    )


def fit(rows: DataFrame) -> PartClassifier | None:
    """Learn the partition from a sample; None for an empty table."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    if sample.empty:
        return None
    vectors = np.array(sample["embedding"].tolist())
    parts = max(1, min(PARTS, len(vectors) // 100))
    graph = neighbour_graph(vectors)
    part = balanced_parts(graph, parts)
    # Own part and those of the neighbours, as shares: a query is sent where its neighbours are likely to be.
    shares = np.eye(parts)[np.column_stack([part, part[graph]])].mean(1)
    return PartClassifier(vectors, shares)


def filed(rows: DataFrame, model: PartClassifier, reach: float) -> DataFrame:
    """Rows with their most probable ``part``, or with each of the parts that hold ``reach`` of the probability."""

    def file(batches):
        for batch in batches:
            if len(batch):
                chance = model.probabilities(np.array(batch["embedding"].tolist()))
                order = np.argsort(-chance, axis=1, kind="stable")
                before = np.cumsum(np.take_along_axis(chance, order, 1), axis=1)
                use = np.column_stack([np.ones(len(batch), bool), before[:, :-1] < reach])
                row, place = np.nonzero(use)
                yield batch.iloc[row].assign(part=order[row, place])

    return rows.mapInPandas(file, "vec_id bigint, embedding array<double>, part int")


def best_of_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of every query, by exact distance, then by id."""
    out = []
    if len(queries) and len(rows):
        ids, vectors = rows["vec_id"].to_numpy(), np.array(rows["embedding"].tolist())
        asked, points = queries["vec_id"].to_numpy(), np.array(queries["embedding"].tolist())
        for start in range(0, len(asked), 200):
            near = squared_distances(points[start : start + 200], vectors)
            near[asked[start : start + 200, None] == ids] = np.inf
            limit = np.partition(near, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            for i, (line, edge) in enumerate(zip(near, limit), start):
                # The matrix product rounds; all rows that could be among the nearest are measured exactly.
                place = np.flatnonzero((line <= edge + 1e-9 * (1 + edge)) & np.isfinite(line))
                exact = np.sqrt(((vectors[place] - points[i]) ** 2).sum(1))
                best = np.lexsort((ids[place], exact))[:k]
                out.append(pd.DataFrame({"query_id": asked[i], "vec_id": ids[place[best]], "score": exact[best]}))
    columns = {"query_id": "int64", "vec_id": "int64", "score": "float64"}
    return pd.concat(out) if out else pd.DataFrame({c: pd.Series(dtype=t) for c, t in columns.items()})


def search(rows: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, reach: float = REACH) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows nearest to every query, other than the row of the same id.

    Nearest first, ties to the smaller vec_id. Vectors that are null, zero or hold null or non-finite numbers take no
    part. Repeated rows count once. An empty table gives an empty result.
    """
    rows, queries = usable(rows).dropDuplicates(["vec_id"]), usable(queries).dropDuplicates(["vec_id"])
    model = fit(rows)
    if model is None:
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows, queries = stored(filed(rows, model, 0.0), "filed-vectors"), stored(filed(queries, model, reach), "queries")
    # Every part is dealt into blocks of bounded size; each block of queries meets each block of rows of its part.
    blocks = {}
    for name, table, size in (("rows", rows, BLOCK_ROWS), ("queries", queries, BLOCK_QUERIES)):
        blocks[name] = table.groupBy("part").agg(F.ceil(F.count("*") / size).cast("int").alias(f"{name}_blocks"))
    sizes = blocks["rows"].join(blocks["queries"], "part")  # one row per part

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_blocks")).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1))
        return table.join(F.broadcast(sizes), "part").select(
            "part", block.alias(own), every.alias(other), "vec_id", "embedding"
        )

    keys = ["part", "rows", "queries"]
    met = dealt(queries, "queries", "rows").groupBy(*keys).cogroup(dealt(rows, "rows", "queries").groupBy(*keys))
    found = met.applyInPandas(lambda q, r: best_of_block(q, r, k), "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    rows = read_table(spark, root, "embeddings")
    return search(rows, rows.filter(F.col("vec_id") % QUERY_STEP == 0))
