"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors in half again and again, by their projection on a random
direction. Vectors close to a split go to both sides, so that near-duplicates seldom
part, and several trees make up for those that do. Vectors are compared exactly within
the leaves. A pair that shares several leaves counts in the first of them only, so links
can be counted without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.components import components
from eddy.llm.meetings import in_cells, map_cells
from eddy.llm.storage import stored
from eddy.llm.unions import roots, unite
from eddy.llm.vectors import matrix, sample_matrix, usable_vectors


class Tree(NamedTuple):
    """A direction for each level, and where each node of a level splits its vectors."""

    directions: np.ndarray
    splits: list[np.ndarray]


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def grow_tree(sample: np.ndarray, depth: int, rng: np.random.Generator, least: int = 16) -> Tree:
    """Split at the median of the sample in each node; a node with fewer than ``least`` uses that of its level."""
    directions = rng.standard_normal((depth, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    node, splits = np.zeros(len(sample), np.int64), []
    for level in range(depth):
        along = sample @ directions[level]
        if len(sample) < least << level:
            splits.append(np.array([np.median(along)]))
        else:
            own = np.full(1 << level, np.median(along))
            order = np.argsort(node, kind="stable")
            starts = np.searchsorted(node[order], np.arange((1 << level) + 1))
            for i in range(1 << level):
                if starts[i + 1] - starts[i] >= least:
                    own[i] = np.median(along[order[starts[i]:starts[i + 1]]])
            splits.append(own)
        node = 2 * node + (along > splits[-1][node % len(splits[-1])])
    return Tree(directions, splits)


def leaves(vectors: np.ndarray, trees: list[Tree], spill: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row and one of its leaves, sorted by both; a vector within ``spill`` of a split takes both sides."""
    rows, codes = [], []
    for number, tree in enumerate(trees):
        row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        for along, split in zip(tree.directions @ vectors.T, tree.splits):
            beyond = along[row] - split[node % len(split)]
            left, right = beyond <= spill, beyond > -spill
            row = np.concatenate([row[left], row[right]])
            node = np.concatenate([2 * node[left], 2 * node[right] + 1])
        rows.append(row)
        codes.append(node * len(trees) + number)
    rows, codes = np.concatenate(rows), np.concatenate(codes)
    order = np.lexsort([codes, rows])
    return rows[order], codes[order]


def links_in_cells(table: pa.Table, least_cosine: float) -> pa.RecordBatch:
    """For each row with a link: the links first met in this leaf, and a vector of its component in the cell."""
    cell, ids, leaf, side, copies = (table.column(c).to_numpy()
                                     for c in ("cell", "vec_id", "leaf", "side", "copies"))
    vectors = _unit(matrix(table.column("embedding")))
    own = table.column("leaves").combine_chunks()
    starts = own.offsets.to_numpy().astype(np.int64)
    starts, every = starts - starts[0], pc.list_flatten(own).to_numpy()
    counts, labels = np.zeros(len(cell), np.int64), np.arange(len(cell))
    edges = np.append(np.flatnonzero(np.diff(cell, prepend=cell[0] - 1)), len(cell))
    for low, high in zip(edges, edges[1:]):
        for start in range(low, high, 512):
            stop = min(high, start + 512)
            a, b = np.nonzero(vectors[start:stop] @ vectors[start:high].T >= least_cosine)
            a, b = a + start, b + start
            keep = (a < b) & ((side[a] == 0) | (side[a] != side[b]))
            a, b = a[keep], b[keep]
            unite(labels, a, b)
            for part in range(0, len(a), 1 << 15):
                x, y = a[part:part + (1 << 15)], b[part:part + (1 << 15)]
                first = _first_shared(starts, every, x, y) == leaf[x]
                np.add.at(counts, x[first], copies[y[first]])
                np.add.at(counts, y[first], copies[x[first]])
    top = roots(labels, np.arange(len(cell)))
    linked = np.flatnonzero((counts > 0) | (top != np.arange(len(cell))))
    return pa.record_batch([pa.array(ids[linked]), pa.array(counts[linked]), pa.array(ids[top[linked]])],
                           ["vec_id", "links", "root"])


def _first_shared(starts: np.ndarray, every: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The smallest leaf that is in the sorted lists of both rows; every pair shares one."""
    i, j = starts[x].copy(), starts[y].copy()
    while True:
        a, b = every[i], every[j]
        if np.array_equal(a, b):
            return a
        i += a < b
        j += b < a


def linked_vectors(table: DataFrame, least_cosine: float = 0.9, trees: int = 6, leaf_rows: int = 1024,
                   sample: int = 16384) -> DataFrame:
    """Count each vector's near-duplicates and name the group that links lead to.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors with a cosine of at least ``least_cosine``)
    and ``component_id`` (the smallest ``vec_id`` that links reach, itself included). Unusable vectors (see
    ``usable_vectors``) have no links. Equal vectors are compared once and then counted as often as they occur.
    The splits of the trees come from about ``sample`` vectors; every vector runs through every tree.
    """
    usable, _ = usable_vectors(table)
    digest = F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b"))
    usable = usable.withColumn("digest", digest)
    distinct = stored(usable.groupBy("digest").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")))
    learned, rows = sample_matrix(distinct.select("vec_id", "embedding"), sample), distinct.count()
    rng = np.random.default_rng(4)
    depth = max(0, int(np.ceil(np.log2(max(1, rows) / leaf_rows))))
    grown = [grow_tree(_unit(learned), depth, rng) for _ in range(trees)] if rows else []
    # Half the typical distance of two linked vectors along one direction.
    spill = np.sqrt((2 - 2 * least_cosine) / max(1, learned.shape[1])) / 2 if rows else 0.0

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row, code = leaves(_unit(matrix(batch.column("embedding"))), grown, spill)
                starts = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
                yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(starts, code)],
                                      [*batch.schema.names, "leaves"])

    kept = distinct.select("vec_id", "copies", "embedding")
    placed = kept.mapInArrow(place, "vec_id bigint, copies bigint, embedding array<double>, leaves array<bigint>")
    cells = in_cells(placed.withColumn("leaf", F.explode("leaves")), "leaf", "vec_id", 2048)
    found = stored(map_cells(cells, lambda t: links_in_cells(t, least_cosine),
                                  "vec_id bigint, links bigint, root bigint", 4096))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = components(found.select("vec_id", "root")).withColumnRenamed("node", "vec_id")
    named = distinct.select("digest", "copies", "vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left") \
        .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("root", "vec_id").alias("component_id"))
    linked = usable.select("vec_id", "digest").join(named, "digest").select("vec_id", "n_links", "component_id")
    rest = table.select(F.col("vec_id").cast("bigint"))
    return rest.join(linked.dropDuplicates(["vec_id"]), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
