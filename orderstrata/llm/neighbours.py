"""Approximate nearest neighbours by Euclidean distance, with a hierarchical k-means tree.

The tree is fitted on a bounded sample and broadcast. Each row is assigned to a leaf, and adjacent leaves are packed
into *cells* of bounded size; a large leaf is hash-partitioned across several. A query traverses the tree in
best-bin-first order and is routed once to each cell that contains one of its leaves. A task keeps one cell in memory
and streams that cell's queries.

The number of leaves to probe is calibrated: an exact search on a sample of the queries provides the ground truth, and
the probe count is increased until it reaches the target recall.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstrata.llm.kmeans_tree import KMeansTree, squared_distances
from orderstrata.llm.tables import has_duplicates
from orderstrata.llm.tasks import (
    Batches,
    Columns,
    columns_of,
    group_sorted_batches,
    map_batches,
)
from orderstrata.llm.text_arrays import (
    distinct_pairs,
    list_array,
    list_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from orderstrata.operators.ordered import first_per_key
from orderstrata.session import materialized

# Maximum number of values in the training sample, which also bounds the tree size regardless of the dimension.
MAX_SAMPLE_VALUES = 8_000_000
QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class _Layout:
    """The tree and its leaf-to-cell mapping: each leaf's number of ``rows``, ``first_cell`` and number of ``cells``."""

    tree: KMeansTree
    rows: np.ndarray
    first_cell: np.ndarray
    cells: np.ndarray

    @classmethod
    def pack(cls, tree: KMeansTree, rows: np.ndarray, cell_rows: int) -> "_Layout":
        cell_counts = -(-rows // cell_rows)
        first_cell = np.zeros(len(rows), np.int64)
        n_cells, free_slots = 0, 0
        for leaf in np.flatnonzero(rows):
            if rows[leaf] > free_slots:
                n_cells = n_cells + cell_counts[leaf]
                free_slots = cell_rows
            first_cell[leaf], free_slots = (
                n_cells - cell_counts[leaf],
                free_slots - rows[leaf],
            )
        return cls(tree, rows, first_cell, cell_counts)

    def filled_bins(self, point: np.ndarray) -> Iterator[int]:
        return (leaf for leaf in self.tree.best_bins(point) if self.rows[leaf])

    def visit(self, point: np.ndarray, n_probes: int, min_rows: int) -> list[int]:
        """Return the best ``n_probes`` leaves, plus any more needed to cover ``min_rows`` rows."""
        leaves, n_rows = [], 0
        for leaf in self.filled_bins(point):
            if len(leaves) >= n_probes and n_rows >= min_rows:
                break
            leaves.append(leaf)
            n_rows += self.rows[leaf]
        return leaves


class TreeIndex:
    """A nearest-neighbour index over ``(vec_id, embedding)`` rows, materialized in the shared folder.

    The tree is fitted on at most ``sample_rows`` rows, sampled by id hash, with about ``leaf_size`` of them per leaf.
    Rows with a null id are excluded, as are vectors that are null or zero, contain a null or non-finite value, or
    differ from the most common dimension. The same rules apply to queries. For duplicate ids, the vector that sorts
    first is used.
    """

    def __init__(
        self,
        vectors: DataFrame,
        branching: int = 16,
        leaf_size: int = 64,
        sample_rows: int = 100_000,
        cell_rows: int = 4_096,
    ):
        sc = vectors.sparkSession.sparkContext
        length_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        self._dimension, _ = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        rows = self._comparable(vectors)
        sample = _to_matrix(
            _sample_by_hash(
                rows, min(sample_rows, MAX_SAMPLE_VALUES // self._dimension)
            ).toArrow()["embedding"]
        )
        tree = KMeansTree.fit(
            sample if len(sample) else np.zeros((1, 1)), branching, leaf_size
        )
        broadcast_tree = sc.broadcast(tree)

        def assign_leaves(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                yield columns_of(batch) | {
                    "leaf": broadcast_tree.value.leaves_of(
                        _to_matrix(batch["embedding"])
                    )
                }

        embedding_type = rows.schema["embedding"].dataType.simpleString()
        assigned = materialized(
            map_batches(
                rows,
                assign_leaves,
                f"vec_id long, embedding {embedding_type}, leaf int",
            )
        )
        leaf_counts = assigned.groupBy("leaf").count().toArrow()
        sizes = np.zeros(len(tree.centres), np.int64)
        sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
        layout = _Layout.pack(tree, sizes, cell_rows)
        self._layout: Broadcast = sc.broadcast(layout)
        self.leaves = int(np.count_nonzero(sizes))

        cell_lookup = pa.table(
            {
                "leaf": np.arange(len(sizes)),
                "first_cell": layout.first_cell,
                "cells": layout.cells,
            }
        )
        self._rows = assigned.join(
            F.broadcast(vectors.sparkSession.createDataFrame(cell_lookup)), "leaf"
        ).selectExpr(
            "first_cell + pmod(xxhash64(vec_id), cells) AS cell",
            "vec_id",
            "embedding",
            "array(leaf) AS leaves",
        )

    def nearest(
        self, queries: DataFrame, k: int = 10, recall: float = 0.95
    ) -> DataFrame:
        """Run ``search`` with the probe count chosen by ``calibrate``."""
        return self.search(queries, k, self.calibrate(queries, k, recall))

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Find each query's ``k`` nearest neighbours, excluding itself, in its best ``n_probes`` leaves.

        Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the distance in double precision, and
        ties are broken by the smaller id. A query probes more leaves if needed to find ``k`` rows. Probing all
        ``leaves`` gives exact results.
        """
        layout = self._layout
        probes = map_batches(
            self._comparable(queries),
            lambda batches: _probe_cells(batches, layout.value, n_probes, k + 1),
            "cell long, vec_id long, embedding array<double>, leaves array<int>",
        )
        # Use a separate vector column for queries, so that indexed rows are shuffled in their original precision.
        probes = probes.withColumnRenamed("embedding", "query")
        cells = self._rows.unionByName(probes, allowMissingColumns=True).repartition(
            "cell"
        )
        cells = cells.sortWithinPartitions("cell", F.col("query").isNotNull(), "vec_id")
        candidates = map_batches(
            cells,
            partial(_search_cells, k=k),
            "query_id long, vec_id long, score double",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(f"rank <= {k}")

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_queries: int = 200
    ) -> int:
        """Return the smallest probe count that reaches ``recall`` with a margin of two standard errors.

        Recall is measured on a sample of up to ``sample_queries`` queries.
        """
        sample = materialized(
            _sample_by_hash(self._comparable(queries), sample_queries)
        )
        ground_truth = self.search(sample, k, self.leaves).select("query_id", "vec_id")
        neighbour_leaves = self._rows.join(F.broadcast(ground_truth), "vec_id").select(
            "query_id", "leaves"
        )
        leaves_by_query: dict[int, list[int]] = {}
        for query_id, (leaf,) in neighbour_leaves.collect():
            leaves_by_query.setdefault(query_id, []).append(leaf)
        if not leaves_by_query:
            return 1

        required_probes = []
        for query_id, embedding in sample.collect():
            if query_id in leaves_by_query:
                leaf_ranks = dict(
                    zip(
                        self._layout.value.filled_bins(np.array(embedding, float)),
                        itertools.count(1),
                    )
                )
                required_probes.append(
                    np.array([leaf_ranks[leaf] for leaf in leaves_by_query[query_id]])
                )
        for n_probes in np.unique(np.concatenate(required_probes)).tolist():
            recalls = np.array(
                [
                    np.count_nonzero(ranks <= n_probes) / len(ranks)
                    for ranks in required_probes
                ]
            )
            if recalls.mean() - 2 * recalls.std() / np.sqrt(len(recalls)) >= recall:
                return n_probes
        return self.leaves

    def _comparable(self, vectors: DataFrame) -> DataFrame:
        rows = _filter_valid_vectors(vectors).filter(
            F.size("embedding") == self._dimension
        )
        return (
            first_per_key(rows, ["vec_id"], "embedding")
            if has_duplicates(vectors, "vec_id")
            else rows
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, value -> coalesce(abs(double(value)) < double('inf'), false))"
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return rows.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, value -> value <> 0)"
    )


def _sample_by_hash(rows: DataFrame, size: int) -> DataFrame:
    """Return up to ``size`` rows with the lowest id hashes. Prefiltering avoids sending ``size`` rows per task."""
    fraction = min(1.0, (1.1 * size + 100) / max(rows.count(), 1))
    scaled_hash = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 52)) / (1 << 52)
    return (
        rows.filter(scaled_hash < fraction).orderBy(scaled_hash, "vec_id").limit(size)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        vectors.flatten()
        .cast(pa.float64())
        .to_numpy()
        .reshape(len(vectors), -1 if len(vectors) else 0)
    )


def _split_query_batches(batches: Batches) -> Batches:
    return (
        batch.slice(start, QUERY_BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), QUERY_BATCH_SIZE)
    )


def _probe_cells(
    batches: Batches, layout: _Layout, n_probes: int, min_rows: int
) -> Iterator[Columns]:
    """Yield one row per query and cell, listing the leaves to probe in that cell."""
    for batch in _split_query_batches(batches):
        query_cells, query_counts, query_leaves = [], [], []
        for point in _to_matrix(batch["embedding"]):
            leaves = np.array(layout.visit(point, n_probes, min_rows), np.int64)
            n_cells = layout.cells[leaves]
            cells, leaves = distinct_pairs(
                concat_ranges(layout.first_cell[leaves], n_cells),
                np.repeat(leaves, n_cells),
            )
            cells, counts = np.unique(cells, return_counts=True)
            query_cells.append(cells)
            query_counts.append(counts)
            query_leaves.append(leaves)
        replicated = batch.take(
            np.repeat(np.arange(len(batch)), [len(cells) for cells in query_cells])
        )
        leaves = list_array(
            np.concatenate(query_leaves),
            lengths_to_offsets(np.concatenate(query_counts)),
        )
        yield columns_of(replicated) | {
            "cell": np.concatenate(query_cells),
            "leaves": leaves,
        }


def _search_cells(batches: Batches, k: int) -> Iterator[Columns]:
    for _, cell_batches in group_sorted_batches(batches, "cell"):
        index_batches, cell = [], None
        for batch in cell_batches:
            n_index_rows = batch["query"].null_count
            if n_index_rows:
                index_batches.append(batch[:n_index_rows])
            for query_batch in _split_query_batches(iter([batch[n_index_rows:]])):
                cell = cell or _IndexCell(pa.concat_batches(index_batches))
                yield cell.nearest(query_batch, k)


class _IndexCell:
    """The indexed rows of one cell, sorted by ascending id."""

    def __init__(self, rows: pa.RecordBatch):
        self._ids = rows["vec_id"].to_numpy()
        self._points = _to_matrix(rows["embedding"])
        self._leaves, self._leaf_of_row = np.unique(
            rows["leaves"].flatten().to_numpy(), return_inverse=True
        )
        self._largest_norm = np.square(self._points).sum(axis=1).max()

    def nearest(self, queries: pa.RecordBatch, k: int) -> Columns:
        """Select candidates by matrix product, with a tolerance for rounding error, then rerank by exact distance."""
        ids = queries["vec_id"].to_numpy()
        points = _to_matrix(queries["query"])
        is_probed = np.zeros((len(ids), len(self._leaves)), bool)
        leaves = np.searchsorted(self._leaves, queries["leaves"].flatten().to_numpy())
        is_probed[offsets_to_row_indices(list_offsets(queries["leaves"])), leaves] = (
            True
        )
        eligible = is_probed[:, self._leaf_of_row] & (ids[:, None] != self._ids)

        estimates = np.where(eligible, squared_distances(points, self._points), np.inf)
        kth = min(k, len(self._ids)) - 1
        tolerance = 1e-11 * (np.square(points).sum(axis=1) + self._largest_norm)
        candidate_masks = eligible & (
            estimates
            <= (np.partition(estimates, kth, axis=1)[:, kth] + tolerance)[:, None]
        )

        neighbour_ids, scores = [], []
        for point, mask in zip(points, candidate_masks, strict=True):
            distances = np.sqrt(np.square(self._points[mask] - point).sum(axis=1))
            top_k = np.argsort(distances, kind="stable")[:k]
            neighbour_ids.append(self._ids[mask][top_k])
            scores.append(distances[top_k])
        query_ids = np.repeat(ids, [len(neighbours) for neighbours in neighbour_ids])
        return {
            "query_id": query_ids,
            "vec_id": np.concatenate(neighbour_ids),
            "score": np.concatenate(scores),
        }
