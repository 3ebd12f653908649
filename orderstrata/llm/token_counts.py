"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document has a segment tree. A leaf is a run of pre-tokens between two stable (*firm*) boundaries, which depend
only on the two adjacent characters. An edit can therefore affect only the leaves that contain an edited character or
its immediate neighbour. Only those leaves are re-encoded, and their ancestors' sums are updated.

The trees are stored as plain array columns alongside the text, so an index can be persisted and edited repeatedly.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderstrata.llm import text_arrays as arrays
from orderstrata.llm.bpe import Tokenizer
from orderstrata.llm.pair_merging import Vocabulary
from orderstrata.llm.pretokens import Pretokens
from orderstrata.llm.segment_tree import Segment, SegmentTree
from orderstrata.llm.tables import scratch_tables, select_texts
from orderstrata.llm.tasks import Batches, Columns, slice_batches, map_batches
from orderstrata.operators.ordered import OrderedGroups, row_count
from orderstrata.session import resolve_work_folder

INDEX_SCHEMA = "doc_id long, text string, n_tokens long, char_sums array<int>, token_sums array<int>"
EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"
# A leaf that grows beyond this many segments is split, and the tree is rebuilt.
MAX_SEGMENTS_PER_LEAF = 4


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens with ``tokenizer``, using segment tree leaves of about ``leaf_chars`` characters."""

    tokenizer: Tokenizer
    leaf_chars: int = 128

    def index(self, docs: DataFrame) -> DataFrame:
        """Build one ``INDEX_SCHEMA`` row per input row, even for null or duplicate ids. Null texts become empty."""
        vocabulary = self.tokenizer.vocabulary
        leaf_chars = self.leaf_chars

        def index_batches(batches: Batches) -> Iterator[Columns]:
            for batch in slice_batches(batches, "text"):
                trees = [
                    SegmentTree.of(segments)
                    for segments in _encode_segments(
                        batch["text"], vocabulary.value, leaf_chars
                    )
                ]
                yield {
                    "doc_id": batch["doc_id"],
                    "text": batch["text"].fill_null(""),
                } | _tree_columns(trees)

        return map_batches(select_texts(docs), index_batches, INDEX_SCHEMA)

    def edit(self, index: DataFrame, edits: Column) -> DataFrame:
        """Apply each row's ``edits`` and return the updated index with ``n_tokens_before`` and ``reencoded_chars``.

        ``edits`` is an array of ``(start, length, replacement)`` in code points. Edits are applied sequentially, each
        to the result of the previous one. Ranges are clamped to the text, and a negative length is treated as 0. A null
        length or replacement is treated as empty. An edit with a null start is a no-op, as is a null array.
        """
        return self._apply(
            _with_empty_edit_stats(index, edits.cast(EDITS_TYPE).alias("edits"))
        )

    def replay(
        self, index: DataFrame, edit_log: DataFrame, edits_per_pass: int = 10_000
    ) -> DataFrame:
        """Like ``edit``, but apply a log of ``(doc_id, seq, start, length, replacement)``, ordered by those columns.

        Duplicate log rows are applied once, and edits to unknown documents are ignored. Each pass applies about
        ``edits_per_pass`` edits per document, regardless of history length, except that edits sharing a ``seq`` always
        stay in the same pass. Later passes read only the documents with pending edits.
        """
        spark = index.sparkSession
        output_path = resolve_work_folder(spark)
        pending = _with_empty_edit_stats(index)
        pass_id = 0
        with scratch_tables(spark) as materialize:
            batched_edits = materialize(_batch_edits(edit_log, edits_per_pass))
            while pass_id is not None:
                current_edits, remaining_edits = batched_edits.filter(
                    F.col("turn") == pass_id
                ), batched_edits.filter(F.col("turn") > pass_id)
                finished = self._apply(
                    pending.join(current_edits.drop("turn"), "doc_id", "left")
                )
                (pass_id,) = remaining_edits.agg(F.min("turn")).first()
                if pass_id is not None:
                    edited = materialize(finished)
                    pending, finished = (
                        edited.join(remaining_edits, "doc_id", how)
                        for how in ("left_semi", "left_anti")
                    )
                finished.write.mode("append").parquet(output_path)
        return spark.read.schema(finished.schema).parquet(output_path)

    def _apply(self, df: DataFrame) -> DataFrame:
        """Apply the ``edits`` column to each row and drop it from the output."""
        vocabulary = self.tokenizer.vocabulary
        leaf_chars = self.leaf_chars

        def edit_batches(batches: Batches) -> Iterator[Columns]:
            for batch in slice_batches(batches, "text"):
                yield _apply_edits(batch, vocabulary.value, leaf_chars)

        return map_batches(
            df,
            edit_batches,
            f"{INDEX_SCHEMA}, n_tokens_before long, reencoded_chars long",
        )


def _with_empty_edit_stats(index: DataFrame, *extra_columns: Column) -> DataFrame:
    stats_columns = F.col("n_tokens").alias("n_tokens_before"), F.expr(
        "0L AS reencoded_chars"
    )
    return index.select(
        *StructType.fromDDL(INDEX_SCHEMA).names, *stats_columns, *extra_columns
    )


def _batch_edits(edit_log: DataFrame, batch_size: int) -> DataFrame:
    """Group each document's edits into one ``edits`` array per pass (``turn``), numbering long histories in parallel."""
    sort_columns = ("seq", "start", "length", "replacement")
    entries = edit_log.select(F.col("doc_id").cast("long"), *sort_columns).filter(
        "doc_id IS NOT NULL"
    )
    entries = entries.withColumn(
        "position", F.coalesce(F.col("seq").cast("long"), F.lit(-(1 << 63)))
    )
    numbered = OrderedGroups(entries, ["doc_id"], "position").before(
        entries.distinct(), earlier=row_count()
    )
    edits = F.transform(
        F.array_sort(F.collect_list(F.struct(*sort_columns))),
        lambda entry: entry.dropFields("seq"),
    )
    by_pass = numbered.groupBy(
        "doc_id", F.expr(f"earlier DIV {batch_size}").alias("turn")
    )
    return by_pass.agg(edits.cast(EDITS_TYPE).alias("edits"))


def _encode_segments(
    texts: pa.Array, vocabulary: Vocabulary, leaf_chars: int
) -> list[list[Segment]]:
    """Encode the texts and split each at the first stable boundary in every block of ``leaf_chars`` characters."""
    pretokens = Pretokens.of(texts)
    row_indices = arrays.offsets_to_row_indices(pretokens.offsets)
    positions = pretokens.edges[:-1] - pretokens.edges[pretokens.offsets[row_indices]]
    stable_starts = np.flatnonzero(pretokens.firm_starts() | (positions == 0))
    segment_starts = stable_starts[
        arrays.differs_from_previous(positions[stable_starts] // leaf_chars)
        | (positions[stable_starts] == 0)
    ]
    boundaries = np.append(segment_starts, len(row_indices))
    token_offsets = arrays.lengths_to_offsets(vocabulary.count(pretokens.pieces))
    char_counts = np.diff(pretokens.edges[boundaries])
    token_counts = np.diff(token_offsets[boundaries])
    segments = list(zip(char_counts.tolist(), token_counts.tolist(), strict=True))
    return [
        segments[start:end]
        for start, end in pairwise(
            np.searchsorted(segment_starts, pretokens.offsets).tolist()
        )
    ]


def _tree_columns(trees: Sequence[SegmentTree]) -> Columns:
    return {
        "n_tokens": [tree.tokens[1] for tree in trees],
        "char_sums": [tree.chars for tree in trees],
        "token_sums": [tree.tokens for tree in trees],
    }


class _EditBuffer:
    """A document's text and segment tree during editing. Stale leaves have a token count of 0 until re-encoded."""

    def __init__(self, text: str, tree: SegmentTree):
        self.text = text
        self.tree = tree
        self._stale = set()

    def replace(
        self, start: int | None, length: int | None, replacement: str | None
    ) -> None:
        """Apply an edit to the text, merge all affected leaves into the first one and mark it stale."""
        if start is None:
            return
        start, end = (
            max(0, min(bound, len(self.text)))
            for bound in (start, start + max(length or 0, 0))
        )
        first_leaf = self.tree.leaf_at(start - 1)
        last_leaf = self.tree.leaf_at(end)
        char_count = (
            sum(self.tree.chars[first_leaf : last_leaf + 1])
            - (end - start)
            + len(replacement or "")
        )
        for leaf in range(first_leaf, last_leaf + 1):
            self.tree.update(leaf, char_count if leaf == first_leaf else 0, 0)
        self._stale.add(first_leaf)
        self.text = self.text[:start] + (replacement or "") + self.text[end:]

    def stale_regions(self) -> list[str]:
        starts = {leaf: self.tree.before(leaf)[0] for leaf in sorted(self._stale)}
        return [
            self.text[start : start + self.tree.chars[leaf]]
            for leaf, start in starts.items()
        ]

    def settle(self, encoded_regions: Iterator[list[Segment]]) -> None:
        """Update each stale leaf from the next item of ``encoded_regions``. Rebuild the tree if any is oversized."""
        tree, oversized_leaves = self.tree, {}
        for leaf in sorted(self._stale):
            segments = next(encoded_regions)
            tree.update(leaf, tree.chars[leaf], sum(tokens for _, tokens in segments))
            if len(segments) > MAX_SEGMENTS_PER_LEAF:
                oversized_leaves[leaf] = segments
        if oversized_leaves:
            non_empty_leaves = (leaf for leaf in tree.leaves if tree.chars[leaf])
            segment_groups = (
                oversized_leaves.get(leaf, [(tree.chars[leaf], tree.tokens[leaf])])
                for leaf in non_empty_leaves
            )
            self.tree = SegmentTree.of(
                [segment for group in segment_groups for segment in group]
            )


def _apply_edits(
    batch: pa.RecordBatch, vocabulary: Vocabulary, leaf_chars: int
) -> Columns:
    """Apply the edits for every document in the batch, then re-encode all affected regions in a single call."""
    index_columns = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("text", "char_sums", "token_sums")
    )
    buffers = []
    for text, char_sums, token_sums, edits in zip(
        *index_columns, batch["edits"].to_pylist(), strict=True
    ):
        buffers.append(
            _EditBuffer(text, SegmentTree(char_sums.tolist(), token_sums.tolist()))
        )
        for edit in filter(None, edits or []):
            buffers[-1].replace(**edit)

    regions_by_doc = [buffer.stale_regions() for buffer in buffers]
    all_regions = pa.array(
        [text for regions in regions_by_doc for text in regions], pa.string()
    )
    encoded_regions = iter(_encode_segments(all_regions, vocabulary, leaf_chars))
    for buffer in buffers:
        buffer.settle(encoded_regions)
    return _tree_columns([buffer.tree for buffer in buffers]) | {
        "doc_id": batch["doc_id"],
        "text": [buffer.text for buffer in buffers],
        "n_tokens_before": batch["n_tokens_before"],
        "reencoded_chars": batch["reencoded_chars"].to_numpy()
        + [sum(map(len, regions)) for regions in regions_by_doc],
    }
