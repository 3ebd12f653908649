"""Exact substring deduplication by super-k-mer partitioning (Li et al., VLDB 2013; Deorowicz et al., 2015).

A window's *minimiser* is the smallest hash among its word n-grams, so identical windows have the same minimiser.
Consecutive windows usually share a minimiser and are shuffled to its bucket as one packed string, a *super-k-mer*.
Sorting then groups identical windows. Hashes are only used for partitioning; windows are compared by their words.

Three optimizations reduce shuffle size and skew:

- Minimisers are counted first. A super-k-mer's text is not sent if no other document has its minimiser.
- A task does not resend a string that it has already sent for a smaller ``doc_id``.
- The windows of a hot (``crowded``) minimiser are sent individually, each bucketed by its own hash.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstrata.llm import text_arrays as arrays
from orderstrata.llm.tables import scratch_tables, select_texts, sanitize_utf8
from orderstrata.llm.tasks import (
    Batches,
    Columns,
    slice_batches,
    map_batches,
    text_slices,
)
from orderstrata.llm.text_arrays import Words
from orderstrata.operators.joins import null_safe_join
from orderstrata.session import materialized

# N-grams of this length rarely repeat by chance, so a shared minimiser almost always means shared text.
MINIMISER_WORDS = 12
# A task clears its cache of sent strings above this size. Clearing it only increases shuffle volume.
MAX_SENT_CACHE_BYTES = 32 << 20

_PACKED_COLUMNS = ("bucket", "packed", "doc_id", "text_hash", "start", "windows")


def find_repeated_spans(
    docs: DataFrame, window: int = 50, skew_threshold: int = 2_000
) -> DataFrame:
    """Return the word ranges ``start:end`` covered by a window that also occurs under a smaller ``doc_id``.

    Ranges may overlap. ``text_hash`` distinguishes rows that share an id. A minimiser with more than ``skew_threshold``
    super-k-mers is treated as a hot key, which affects partitioning but not the result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = select_texts(docs)
    with scratch_tables(docs.sparkSession) as materialize:
        super_kmers = map_batches(
            texts.filter("doc_id IS NOT NULL").withColumn("text_hash", F.hash("text")),
            partial(_find_super_kmers, window=window),
            "doc_id long, text_hash int, start int, windows int, minimiser long",
        )
        super_kmers = materialize(super_kmers)
        shared_minimisers = (
            super_kmers.groupBy("minimiser")
            .agg(
                F.expr("min(doc_id) < max(doc_id) AS shared"),
                F.expr(f"count(*) > {skew_threshold} AS crowded"),
            )
            .filter("shared")
        )
        candidates = materialized(
            null_safe_join(super_kmers, shared_minimisers, ["minimiser"], "inner")
            .groupBy("doc_id", "text_hash")
            .agg(
                F.collect_set(
                    F.struct("start", "windows", "minimiser", "crowded")
                ).alias("wanted")
            )
        )
    packed = map_batches(
        _join_annotations(texts, candidates, "inner").select("text", "notes.*"),
        partial(_pack_super_kmers, window=window),
        "bucket long, packed binary, doc_id long, text_hash int, start int, windows int",
    )
    buckets = packed.repartition("bucket").sortWithinPartitions("bucket", "doc_id")
    return map_batches(
        buckets,
        partial(_find_repeats, window=window),
        "doc_id long, text_hash int, start int, end int",
    )


def remove_repeated_spans(
    docs: DataFrame, window: int = 50, skew_threshold: int = 2_000
) -> DataFrame:
    """Remove duplicate spans from ``text``, returning ``document``, ``n_words`` and ``n_removed`` for each input row.

    Words are delimited by spaces and U+0009 to U+000D. A word and its trailing whitespace are removed if a window
    covering it also occurs under a smaller ``doc_id``. Windows are matched against the original input, and repeats
    within a single document are kept. A null text stays null and has no words. Rows that share an id are not
    deduplicated against each other, and rows with a null id are excluded from matching entirely.
    """
    spans = find_repeated_spans(docs, window, skew_threshold)
    spans_by_text = spans.groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    sanitized_docs = docs.withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "text": sanitize_utf8()}
    )
    # Nondeterministic so Spark won't inline the UDF into a later filter and process each text twice, in two workers.
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, "text string, n_words long, n_removed long"
    ).asNondeterministic()
    return (
        _join_annotations(sanitized_docs, spans_by_text, "left")
        .select(
            F.struct("docs.*").alias("document"),
            remove_spans_udf("docs.text", "notes.spans").alias("cut"),
        )
        .withColumn("document", F.col("document").withField("text", F.col("cut.text")))
        .select("document", "cut.n_words", "cut.n_removed")
    )


def _join_annotations(docs: DataFrame, annotations: DataFrame, how: str) -> DataFrame:
    """Join documents to their much smaller annotations. A shuffle hash join avoids sorting the texts. Both joins in
    this module use the same condition, so Spark reuses a single shuffle of the texts.
    """
    join_condition = F.expr(
        "docs.doc_id <=> notes.doc_id AND hash(docs.text) = notes.text_hash"
    )
    return docs.alias("docs").join(
        annotations.alias("notes").hint("shuffle_hash"), join_condition, how
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_super_kmers(batches: Batches, window: int) -> Iterator[Columns]:
    ngram_size = min(MINIMISER_WORDS, (window + 1) // 2)
    for batch in slice_batches(batches, "text"):
        words = Words.between_spaces(batch["text"])
        window_counts = np.maximum(np.diff(words.offsets) - window + 1, 0)
        window_starts = arrays.concat_ranges(words.offsets[:-1], window_counts)
        row_indices = arrays.offsets_to_row_indices(
            arrays.lengths_to_offsets(window_counts)
        )
        minimisers = _sliding_minimum(
            arrays.ngram_hashes(words.hashes(), ngram_size), window - ngram_size + 1
        )[window_starts]
        run_starts = np.flatnonzero(
            arrays.differs_from_previous(minimisers)
            | arrays.differs_from_previous(row_indices)
        )
        yield {
            "doc_id": batch["doc_id"].take(row_indices[run_starts]),
            "text_hash": batch["text_hash"].take(row_indices[run_starts]),
            "start": window_starts[run_starts] - words.offsets[row_indices[run_starts]],
            "windows": np.diff(run_starts, append=len(window_starts)),
            "minimiser": minimisers[run_starts].view(np.int64),
        }


class _SuperKmerRouter:
    """Routes one task's super-k-mers to buckets. A null ``packed`` value marks a known duplicate."""

    def __init__(self):
        self._senders: dict[bytes, int] = {}
        self._bytes = 0

    def route(
        self,
        doc_id: int,
        pack_windows: Callable[[int, int], bytes],
        start: int,
        windows: int,
        minimiser: int,
        is_hot_key: bool,
    ) -> Iterator[tuple[int, bytes | None, int, int]]:
        """Yield ``(bucket, packed, start, windows)`` records for a super-k-mer, reading text via ``pack_windows``."""
        packed = pack_windows(start, windows)
        if self._was_sent(packed, doc_id):
            yield doc_id, None, start, windows
        elif not is_hot_key:
            yield minimiser, packed, start, windows
        else:
            for position in range(start, start + windows):
                packed_window = pack_windows(position, 1)
                yield from self.route(
                    doc_id,
                    pack_windows,
                    position,
                    1,
                    xxhash.xxh3_64_intdigest(packed_window) >> 1,
                    False,
                )

    def _was_sent(self, packed: bytes, doc_id: int) -> bool:
        if self._senders.get(packed, doc_id) < doc_id:
            return True
        if self._bytes > MAX_SENT_CACHE_BYTES:
            self._senders, self._bytes = {}, 0
        self._senders[packed] = doc_id
        self._bytes += len(packed) + 128
        return False


def _pack_super_kmers(batches: Batches, window: int) -> Iterator[Columns]:
    router = _SuperKmerRouter()
    for batch in slice_batches((batch.sort_by("doc_id") for batch in batches), "text"):
        words = Words.between_spaces(batch["text"])
        separator = pa.scalar(b" ", pa.large_binary())
        joined_words = pc.binary_join(
            arrays.list_array(words.values, words.offsets[[0, -1]]), separator
        )[0].as_py()
        byte_offsets = arrays.lengths_to_offsets(words.ends - words.starts + 1)
        candidate_columns = [
            field.to_numpy(zero_copy_only=False).tolist()
            for field in batch["wanted"].flatten().flatten()
        ]
        row_indices = arrays.offsets_to_row_indices(
            arrays.list_offsets(batch["wanted"])
        )
        doc_columns = (
            batch["doc_id"].to_numpy(),
            batch["text_hash"].to_numpy(),
            words.offsets,
        )
        records = []
        for doc_id, text_hash, first_word, *super_kmer in zip(
            *(column[row_indices].tolist() for column in doc_columns),
            *candidate_columns,
            strict=True,
        ):
            pack_windows = partial(
                _slice_packed_windows, joined_words, byte_offsets[first_word:], window
            )
            for bucket, packed, start, windows in router.route(
                doc_id, pack_windows, *super_kmer
            ):
                records.append((bucket, packed, doc_id, text_hash, start, windows))
        yield dict(zip(_PACKED_COLUMNS, zip(*records, strict=True), strict=True))


def _slice_packed_windows(
    spaced: bytes, edges: np.ndarray, window: int, start: int, windows: int
) -> bytes:
    return spaced[edges[start] : edges[start + windows + window - 1] - 1]


def _find_repeats(batches: Batches, window: int) -> Iterator[Columns]:
    """Yield the spans of duplicate windows. Input is sorted by bucket and ascending ``doc_id``, so only rows holding
    a window's first occurrence in the unfinished bucket are carried over to the next batch.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in slice_batches(batches, "packed"):
        rows = pa.concat_batches([*carryover, batch])
        buckets, doc_ids, starts = (
            rows[name].to_numpy() for name in ("bucket", "doc_id", "start")
        )
        window_counts = rows["windows"].to_numpy()
        has_text = rows["packed"].is_valid().to_numpy(zero_copy_only=False)
        offsets = arrays.lengths_to_offsets(window_counts)
        row_indices = arrays.offsets_to_row_indices(offsets)

        words = Words.between_spaces(rows["packed"])
        window_ids = arrays.ngram_ids(words.ids, window)[
            arrays.concat_ranges(words.offsets[:-1], window_counts * has_text)
        ]
        # Identical windows share a bucket, so for each window id, row order matches doc_id order.
        window_ids, sorted_indices = arrays.distinct_pairs(
            window_ids, np.flatnonzero(has_text[row_indices])
        )
        group_starts = np.flatnonzero(arrays.differs_from_previous(window_ids))
        first_rows = row_indices[sorted_indices[group_starts]]
        counts = np.diff(group_starts, append=len(window_ids))
        is_duplicate = np.ones(len(row_indices), bool)
        is_duplicate[sorted_indices] = doc_ids[row_indices[sorted_indices]] > np.repeat(
            doc_ids[first_rows], counts
        )
        is_duplicate[: offsets[len(rows) - len(batch)]] = False

        carryover = [
            rows.take(np.unique(first_rows[buckets[first_rows] == buckets[-1]]))
        ]
        run_starts, run_ends = arrays.find_true_runs(is_duplicate, offsets)
        shift = (starts - offsets[:-1])[row_indices[run_starts]]
        yield {
            "doc_id": doc_ids[row_indices[run_starts]],
            "text_hash": rows["text_hash"].take(row_indices[run_starts]),
            "start": run_starts + shift,
            "end": run_ends + shift + window - 1,
        }


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans(texts[row_slice], spans[row_slice])
            for row_slice in text_slices(texts)
        ]
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words.between_spaces(texts)
    first_word = words.offsets[
        arrays.offsets_to_row_indices(arrays.list_offsets(spans))
    ]
    start_counts, end_counts = (
        np.bincount(first_word + boundary.to_numpy(), minlength=len(words.starts) + 1)
        for boundary in spans.flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    run_starts, run_ends = arrays.find_true_runs(is_removed, words.offsets)
    row_indices = np.searchsorted(words.offsets, run_starts, "right") - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[run_ends],
        words.byte_offsets[row_indices + 1],
    )
    lengths = byte_ends - words.starts[run_starts]
    data = np.delete(
        words.data, arrays.concat_ranges(words.starts[run_starts], lengths)
    )
    offsets = words.byte_offsets - arrays.lengths_to_offsets(
        np.bincount(row_indices, lengths, len(texts)).astype(np.int64)
    )
    deduplicated = pc.if_else(
        texts.is_valid(), arrays.binary_array(data, offsets).cast(texts.type), texts
    )
    counts = np.diff(words.offsets), np.diff(
        arrays.lengths_to_offsets(is_removed)[words.offsets]
    )
    return pa.StructArray.from_arrays(
        [deduplicated, *counts], ["text", "n_words", "n_removed"]
    )
