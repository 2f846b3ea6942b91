"""Approximate nearest neighbours by learned partitions.

A bounded sample of the vectors is joined to a neighbour graph, and the graph is cut into
parts of equal size with few edges between them. A small neural network learns, from a
vector alone, how its neighbours spread over the parts. It then gives every vector a part
and sends a query to the most probable ones, where all vectors are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.meetings import map_cells
from eddy.llm.storage import stored
from eddy.llm.vectors import matrix, sample_matrix, usable_vectors


class Router(NamedTuple):
    """Weights of a network with one hidden layer."""

    scale: float
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """How a vector's neighbours spread over the parts."""
        return _softmax(np.maximum(vectors * self.scale @ self.hidden + self.hidden_bias, 0) @ self.out + self.out_bias)


def _softmax(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, links: int) -> np.ndarray:
    """The ``links`` others with the largest inner product, for each vector."""
    links = min(links, len(vectors) - 1)
    found = np.zeros((len(vectors), links), np.int64)
    for low in range(0, len(vectors), 1024):
        scores = vectors[low:low + 1024] @ vectors.T
        scores[np.arange(len(scores)), np.arange(low, low + len(scores))] = -np.inf
        found[low:low + 1024] = np.argpartition(-scores, links - 1, axis=1)[:, :links]
    return found


def balanced_parts(graph: np.ndarray, depth: int, rng: np.random.Generator) -> np.ndarray:
    """Cut the graph in half ``depth`` times, each time along the slowest wave that runs over it."""
    parts = np.zeros(len(graph), np.int64)
    for _ in range(depth):
        halves = np.zeros(len(graph), np.int64)
        for part in np.unique(parts):
            nodes = np.flatnonzero(parts == part)
            place = np.full(len(graph), -1)
            place[nodes] = np.arange(len(nodes))
            near = place[graph[nodes]]
            a, b = np.nonzero(near >= 0)[0], near[near >= 0]
            a, b = np.concatenate([a, b]), np.concatenate([b, a])
            degree = np.bincount(a, minlength=len(nodes)) + 1e-9
            wave = rng.standard_normal(len(nodes))
            for _ in range(60):
                wave -= (wave * degree).sum() / degree.sum()
                wave = (wave + np.bincount(a, wave[b], len(nodes)) / degree) / 2
                wave /= np.linalg.norm(wave) or 1
            halves[nodes[np.argsort(wave, kind="stable")[len(nodes) // 2:]]] = 1
        parts = 2 * parts + halves
    return parts


def learn_router(vectors: np.ndarray, depth: int = 4, links: int = 10, hidden: int = 128,
                 epochs: int = 15) -> Router:
    """Cut the sample's neighbour graph into ``2 ** depth`` parts and learn where neighbours are."""
    rng = np.random.default_rng(7)
    graph = neighbour_graph(vectors, links)
    parts = balanced_parts(graph, depth, rng)
    target = np.eye(2**depth)[parts] / 2 + np.eye(2**depth)[parts[graph]].mean(axis=1) / 2
    scale = np.sqrt(vectors.shape[1]) / np.linalg.norm(vectors, axis=1).mean()
    weights = [rng.standard_normal((vectors.shape[1], hidden)) / np.sqrt(vectors.shape[1]), np.zeros(hidden),
               np.zeros((hidden, 2**depth)), np.zeros(2**depth)]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(vectors))
        for low in range(0, len(vectors), 256):
            rows = order[low:low + 256]
            inputs = vectors[rows] * scale
            active = np.maximum(inputs @ weights[0] + weights[1], 0)
            error = (_softmax(active @ weights[2] + weights[3]) - target[rows]) / len(rows)
            back = error @ weights[2].T * (active > 0)
            step += 1
            for weight, slope, mean, square in zip(
                    weights, (inputs.T @ back, back.sum(axis=0), active.T @ error, error.sum(axis=0)), means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                weight -= 0.003 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Router(float(scale), *weights)


def nearest_in_cells(table: pa.Table, k: int) -> pa.RecordBatch:
    """The ``k`` nearest vectors of each query within its cell; equal scores go to the smaller id."""
    table = table.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
    cell, ids, query = (table.column(c).to_numpy() for c in ("cell", "vec_id", "is_query"))
    vectors = matrix(table.column("embedding"))
    found = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
    for low, high in zip(*_runs(cell)):
        rows = low + np.flatnonzero(~query[low:high])
        for start in range(0, high - low, 512):
            asked = low + start + np.flatnonzero(query[low + start:min(high, low + start + 512)])
            if not len(rows) or not len(asked):
                continue
            scores = vectors[asked] @ vectors[rows].T
            scores[ids[asked][:, None] == ids[rows]] = -np.inf
            last = -np.partition(-scores, min(k, len(rows)) - 1, axis=1)[:, min(k, len(rows)) - 1, None]
            # Equal vectors may differ in the last bit of a matrix product.
            above = scores > last + 1e-12
            level = (scores >= last - 1e-12) & ~above & (scores > -np.inf)
            level &= np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True)
            a, b = np.nonzero(above | level)
            found.append((ids[asked[a]], ids[rows[b]], (vectors[asked[a]] * vectors[rows[b]]).sum(axis=1)))
    return pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return starts, np.append(starts[1:], len(keys))


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 20, sample: int = 8192, depth: int = 4,
                       mass: float = 0.97, block_rows: int = 8192) -> DataFrame:
    """The ``k`` vectors with the largest inner product that are found for each query.

    Every usable row is indexed, and ``is_query`` picks the queries among them. A query visits parts, the most probable
    first, until they should hold ``mass`` of its neighbours. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; equal scores go to the smaller id. The partition is learned from about ``sample`` vectors.
    Unusable vectors (see ``usable_vectors``) neither ask nor answer. ``vec_id`` must be unique: repeated rows
    answer as often as they occur.
    """
    usable, _ = usable_vectors(table)
    learned = sample_matrix(usable, sample)
    if len(learned) < 2:
        return usable.limit(0).selectExpr("vec_id query_id", "int(0) rank", "vec_id", "double(0) score")
    # A part needs some hundred examples to be learned.
    depth = min(depth, max(0, int(np.log2(len(learned) / 128))))
    router = learn_router(learned, depth)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                spread = router.probabilities(matrix(batch.column("embedding")))
                order = np.argsort(-spread, axis=1, kind="stable")
                held = np.cumsum(np.take_along_axis(spread, order, axis=1), axis=1)
                visits = 1 + (held < mass).sum(axis=1).clip(max=order.shape[1] - 1)
                yield pa.record_batch([*batch.columns, pa.array([row[:n] for row, n in zip(order, visits)])],
                                      [*batch.schema.names, "parts"])

    routed = stored(usable.withColumn("is_query", F.coalesce(is_query, F.lit(False))).mapInArrow(
        route, "vec_id bigint, embedding array<double>, is_query boolean, parts array<bigint>"))
    answers = routed.select("vec_id", "embedding", F.lit(False).alias("is_query"), F.col("parts")[0].alias("part"))
    asks = routed.where("is_query").select("vec_id", "embedding", "is_query", F.explode("parts").alias("part"))
    cells = _dealt(answers, asks, block_rows).unionByName(_dealt(asks, answers, block_rows, turned=True))
    found = map_cells(cells, lambda t: nearest_in_cells(t, k), "query_id bigint, vec_id bigint, score double",
                      block_rows)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def _dealt(rows: DataFrame, others: DataFrame, block_rows: int, turned: bool = False) -> DataFrame:
    """Deal the rows of a part into blocks, and copy each to its cells with the blocks of the other side."""
    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("part").agg(F.ceil(F.count("*") / block_rows).cast("int").alias(name))

    own = F.pmod(F.xxhash64("vec_id"), F.col("own_blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
    pair = ["other", "own"] if turned else ["own", "other"]
    sized = rows.join(blocks(rows, "own_blocks"), "part").join(blocks(others, "other_blocks"), "part")
    cell = F.xxhash64("part", *[F.col(c).cast("bigint") for c in pair])
    return sized.withColumn("own", own).withColumn("other", other) \
        .select("vec_id", "embedding", "is_query", cell.alias("cell"))
