"""Near-duplicate clustering: min-max hash LSH generates candidates, and exact Jaccard similarity verifies each match.

Buckets are never exploded into all candidate pairs, and never truncated:

1. Exact duplicates are removed, keeping the document with the smallest id.
2. Each bucket member is compared with one pivot, the member with the most band collisions. This resolves a cluster of
   near-duplicates of any size with a few comparisons per document.
3. A bucket is unresolved if its non-pivot members span several clusters. A member is pruned if too few of its shingles
   occur in other clusters to reach the threshold. This eliminates buckets caused by shared boilerplate.
4. The remaining members are compared exhaustively, in tiles of bounded size that return only a spanning forest.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstrata.llm.components import find_component_roots, with_component_root
from orderstrata.llm.minhash import MinMaxHash, ShingleSets
from orderstrata.llm.tables import (
    Materializer,
    has_duplicates,
    scratch_tables,
    select_texts,
)
from orderstrata.llm.tasks import (
    Batches,
    Columns,
    columns_of,
    slice_batches,
    map_batches,
)
from orderstrata.llm.text_arrays import list_array
from orderstrata.operators.joins import null_safe_join
from orderstrata.operators.ordered import first_per_key
from orderstrata.session import materialized

# Each document counts as at least this many shingles, which bounds a tile's document count as well as its text size.
MIN_DOCUMENT_LOAD = 200


@dataclass(frozen=True)
class NearDuplicates:
    """Matches documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    The default ``hashing`` suits thresholds of 80 percent and above; use more or shorter bands for lower ones.
    ``block_load`` is the number of shingles per block. A tile is a pair of blocks.
    """

    shingle_words: int = 5
    percent: int = 80
    hashing: MinMaxHash = MinMaxHash()
    block_load: int = 100_000

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``doc_id``: ``n_shingles``, ``component_id`` (its cluster's smallest id) and ``kept``.

        Texts that are null or have no words never match. Rows with a null id are dropped. For duplicate ids, the text
        with the smallest SHA-256 is used.
        """
        texts = (
            select_texts(docs)
            .filter("doc_id IS NOT NULL")
            .withColumn("digest", F.unhex(F.sha2("text", 256)))
        )
        with scratch_tables(docs.sparkSession) as store:
            signatures = store(
                first_per_key(
                    self.hashing.sign(texts, self.shingle_words), ["doc_id"], "digest"
                )
            )
            non_empty = signatures.filter("n_shingles > 0")
            candidates = store(
                _find_bucket_candidates(first_per_key(non_empty, ["digest"], "doc_id"))
            )
            candidate_keys = candidates.select("doc_id", "digest").hint("shuffle_hash")
            texts = store(
                texts.join(candidate_keys, ["doc_id", "digest"], "left_semi").drop(
                    "digest"
                )
            )

            pivot_pairs = store(_pair_with_pivots(candidates))
            roots = find_component_roots(
                self._links_to_pivots(pivot_pairs, texts), store
            )
            members = with_component_root(
                pivot_pairs.select("bucket", "doc_id", "n_shingles"),
                "doc_id",
                roots,
                "label",
            )
            merged_roots = find_component_roots(
                self._links_between_classes(members, texts, store), store
            )

            canonical_ids = non_empty.groupBy("digest").agg(
                F.min("doc_id").alias("original")
            )
            rows = null_safe_join(
                signatures.drop("buckets"), canonical_ids, ["digest"], "left"
            )
            rows = with_component_root(
                rows.withColumn("original", F.coalesce("original", "doc_id")),
                "original",
                roots,
                "label",
            )
            rows = with_component_root(rows, "label", merged_roots, "component_id")
            clusters = rows.selectExpr(
                "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
            )
            return materialized(clusters)

    def keep_one_each(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one row per cluster, choosing the smallest id. All rows with a null id are kept."""
        duplicate_ids = self.classes(docs).filter("NOT kept").select("doc_id")
        retained = docs.join(duplicate_ids, "doc_id", "left_anti").select(
            *(docs[name] for name in docs.columns)
        )
        if not has_duplicates(docs, "doc_id"):
            return retained
        rows = retained.select(
            "doc_id", F.sha2("text", 256).alias("digest"), F.struct("*").alias("row")
        )
        deduplicated = first_per_key(
            rows.filter("doc_id IS NOT NULL"), ["doc_id"], "digest"
        )
        return deduplicated.select("row.*").union(retained.filter("doc_id IS NULL"))

    def _is_link(self, overlap, size, other_size):
        """Check whether the Jaccard similarity meets the threshold. Accepts NumPy arrays or Spark columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def _links_to_pivots(self, pivot_pairs: DataFrame, texts: DataFrame) -> DataFrame:
        sizes = F.col("n_shingles"), F.col("pivot_shingles")
        pairs = pivot_pairs.filter(self._is_link(F.least(*sizes), *sizes)).selectExpr(
            "doc_id AS a", "pivot AS b"
        )
        pairs = (
            pairs.distinct()
            .join(texts.toDF("a", "a_text"), "a")
            .join(texts.toDF("b", "b_text"), "b")
        )

        def verify_pairs(batches: Batches) -> Iterator[Columns]:
            for batch in slice_batches(batches, "a_text", "b_text"):
                encoded_texts = pa.concat_arrays(
                    [batch["a_text"], batch["b_text"]]
                ).dictionary_encode()
                sets = ShingleSets(encoded_texts.dictionary, self.shingle_words)
                a, b = encoded_texts.indices.to_numpy().reshape(2, -1)
                is_match = self._is_link(
                    sets.overlaps(a, b), sets.sizes[a], sets.sizes[b]
                )
                yield columns_of(batch.select(["a", "b"]).filter(is_match))

        return map_batches(pairs, verify_pairs, "a long, b long")

    def _links_between_classes(
        self, members: DataFrame, texts: DataFrame, store: Materializer
    ) -> DataFrame:
        """Return edges between cluster labels that account for all matches not involving a pivot."""
        members = store(_get_unresolved_members(members, self.block_load))
        if members.isEmpty():
            return members.selectExpr("label AS a", "label AS b")
        max_overlap = F.col("foreign")
        size = F.col("n_shingles")
        candidates = self._foreign_shingles(members, texts, store).filter(
            self._is_link(max_overlap, size, max_overlap)
        )
        members = store(members.join(candidates.drop("n_shingles"), "doc_id"))
        min_sizes = members.groupBy("bucket").agg(F.min(size).alias("smallest"))
        members = null_safe_join(members, min_sizes, ["bucket"], "inner")
        members = store(
            members.filter(self._is_link(max_overlap, size, F.col("smallest")))
        )

        tiles = (
            _assign_tiles(members, self.block_load)
            .join(texts, "doc_id")
            .select("bucket", "low", "high", "label", "text")
        )
        return tiles.groupBy("bucket", "low", "high").applyInArrow(
            lambda tile: self._span(tile), "a long, b long"
        )

    def _foreign_shingles(
        self, members: DataFrame, texts: DataFrame, store: Materializer
    ) -> DataFrame:
        """Count each member's shingles that occur in members of other clusters. Hash collisions can only overcount."""

        def hash_shingles(batches: Batches) -> Iterator[Columns]:
            for batch in slice_batches(batches, "text"):
                sets = ShingleSets(batch["text"], self.shingle_words)
                yield columns_of(batch) | {
                    "shingles": list_array(sets.hashes().view(np.int64), sets.offsets)
                }

        docs = (
            members.select("doc_id", "n_shingles", "label")
            .distinct()
            .join(texts, "doc_id")
        )
        sets = store(
            map_batches(
                docs,
                hash_shingles,
                "doc_id long, n_shingles long, label long, shingles array<long>",
            )
        )
        shingles = sets.select(
            "doc_id", "n_shingles", "label", F.explode("shingles").alias("shingle")
        )
        cross_cluster = (
            shingles.groupBy("shingle")
            .agg(F.expr("min(label) < max(label) AS crosses"))
            .filter("crosses")
        )
        shared_shingles = null_safe_join(
            shingles, cross_cluster, ["shingle"], "left_semi"
        )
        return shared_shingles.groupBy("doc_id", "n_shingles").agg(
            F.count("*").alias("foreign")
        )

    def _span(self, tile: pa.Table) -> pa.Table:
        """Compare all texts in a tile pairwise, and return a spanning forest of the matches between their labels."""
        sets = ShingleSets(tile["text"].combine_chunks(), self.shingle_words)
        labels = tile["label"].to_numpy()
        adjacency = self._is_link(
            sets.overlap_matrix(), sets.sizes[:, None], sets.sizes
        ) & (labels[:, None] != labels)
        root = np.full(len(labels), -1)
        for start in np.flatnonzero(adjacency.any(axis=1)):
            frontier = [start] if root[start] < 0 else []
            while len(frontier):
                root[frontier] = start
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (root < 0))
        return pa.table({"a": labels[root >= 0], "b": labels[root[root >= 0]]})


def _find_bucket_candidates(signatures: DataFrame) -> DataFrame:
    """Return the documents that share ``buckets`` with others. ``company`` is the total size of those buckets."""
    members = signatures.select("doc_id", F.explode("buckets").alias("bucket"))
    collisions = null_safe_join(
        members,
        members.groupBy("bucket").count().filter("count > 1"),
        ["bucket"],
        "inner",
    )
    by_doc = collisions.groupBy("doc_id").agg(
        F.collect_list("bucket").alias("buckets"), F.sum("count").alias("company")
    )
    return by_doc.join(signatures.drop("buckets"), "doc_id")


def _pair_with_pivots(candidates: DataFrame) -> DataFrame:
    """Pair each non-pivot bucket member with the pivot of its bucket."""
    members = candidates.select(
        "doc_id", "n_shingles", "company", F.explode("buckets").alias("bucket")
    )
    top_members = members.groupBy("bucket").agg(
        F.expr("min(struct(-company, doc_id, n_shingles)) AS best")
    )
    pivots = top_members.selectExpr(
        "bucket", "best.doc_id AS pivot", "best.n_shingles AS pivot_shingles"
    )
    return null_safe_join(members.drop("company"), pivots, ["bucket"], "inner").filter(
        "doc_id <> pivot"
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return buckets with multiple labels, with the dominant label (``major``), its load and the remaining load.

    Buckets with identical members are deduplicated.
    """
    by_label = members.groupBy("bucket", "label").agg(
        F.expr(f"sum(greatest(n_shingles, {MIN_DOCUMENT_LOAD})) AS load"),
        F.expr("bit_xor(xxhash64(doc_id)) AS roster"),
    )
    by_bucket = by_label.groupBy("bucket").agg(
        F.expr("max(struct(load, label)).label AS major"),
        F.expr("max(load) AS major_load"),
        F.expr("sum(load) - max(load) AS minor_load"),
        F.expr("bit_xor(roster) AS roster"),
    )
    by_membership = by_bucket.filter("minor_load > 0").groupBy(
        "major", "major_load", "minor_load", "roster"
    )
    return by_membership.agg(F.min("bucket").alias("bucket"))


def _get_unresolved_members(members: DataFrame, block_load: int) -> DataFrame:
    """Return the members of unresolved buckets, merging large buckets that have the same dominant label.

    A large cluster of near-duplicates fills a bucket in every band. Merging tiles it once instead of once per band.
    """
    merged_bucket = F.expr(
        f"IF(major_load + minor_load > {block_load}, xxhash64(major), bucket) AS bucket"
    )
    unresolved = null_safe_join(
        members, _find_unresolved_buckets(members), ["bucket"], "inner"
    )
    return unresolved.select(merged_bucket, "doc_id", "n_shingles", "label").distinct()


def _assign_tiles(members: DataFrame, block_load: int) -> DataFrame:
    """Hash-partition each unresolved bucket into blocks, and pair the blocks into ``(low, high)`` tiles.

    The dominant label's blocks come last and are never paired with each other, as their members are already connected.
    """
    block_counts = {
        "minors": F.ceil(F.col("minor_load") / block_load),
        "majors": F.ceil(F.col("major_load") / block_load),
    }
    block_expr = "IF(label = major, minors + pmod(xxhash64(doc_id), majors), pmod(xxhash64(doc_id), minors))"
    other_blocks_expr = "array_remove(sequence(0, IF(label = major, minors, minors + majors) - 1), block)"
    return (
        null_safe_join(
            members,
            _find_unresolved_buckets(members).withColumns(block_counts),
            ["bucket"],
            "inner",
        )
        .withColumn("block", F.expr(block_expr))
        .withColumn("other", F.explode(F.expr(other_blocks_expr)))
        .selectExpr(
            "bucket",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "doc_id",
            "label",
        )
    )
