"""Shingle sets, min-max hash signatures (Ji et al., ICDM 2013), and exact set comparisons.

Each permutation produces two signature values, its minimum and its maximum. Each matches between two sets with a
probability equal to their Jaccard similarity, so the fraction of matching values is an unbiased estimator. The two are
slightly anti-correlated, which gives lower variance than standard MinHash with twice as many permutations.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from orderstrata.llm import text_arrays as arrays
from orderstrata.llm.tasks import (
    Batches,
    Columns,
    columns_of,
    slice_batches,
    map_batches,
)
from orderstrata.llm.text_arrays import Words

# Number of incidence matrix columns multiplied per block.
_MATRIX_COLUMNS = 2_048


class ShingleSets:
    """The distinct shingles of each ASCII-lowercased text. A text shorter than ``size`` words forms a single shingle.

    ``names`` holds the shingle IDs of all texts, delimited by ``offsets``. Within an instance, equal IDs mean identical
    shingles.
    """

    def __init__(self, texts: pa.Array, size: int):
        self._words = Words.between_spaces(pc.ascii_lower(texts))
        self._size = size
        word_counts = np.diff(self._words.offsets)
        # Pad the end of each text so that short texts still fill a shingle.
        self._padded_offsets = arrays.lengths_to_offsets(word_counts + size - 1)
        shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
        self._starts = arrays.concat_ranges(self._padded_offsets[:-1], shingle_counts)
        self._names = arrays.ngram_ids(self._padded(self._words.ids + 1), size)[
            self._starts
        ]
        self.rows, self.names = arrays.distinct_pairs(
            arrays.offsets_to_row_indices(arrays.lengths_to_offsets(shingle_counts)),
            self._names,
        )
        self.sizes = np.bincount(self.rows, minlength=len(texts))
        self.offsets = arrays.lengths_to_offsets(self.sizes)

    def _padded(self, word_values: np.ndarray) -> np.ndarray:
        padded = np.zeros(self._padded_offsets[-1], word_values.dtype)
        padded[
            arrays.concat_ranges(
                self._padded_offsets[:-1], np.diff(self._words.offsets)
            )
        ] = word_values
        return padded

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each shingle in ``names``. Hashes are stable across batches."""
        hash_by_id = np.zeros(self._names.max(initial=0) + 1, np.uint64)
        hash_by_id[self._names] = arrays.ngram_hashes(
            self._padded(self._words.hashes()), self._size
        )[self._starts]
        return hash_by_id[self.names]

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the shingles shared by each pair of rows."""
        rows = np.concatenate([left, right])
        pair_ids = np.repeat(np.arange(len(rows)) % len(left), self.sizes[rows])
        union_pair_ids, _ = arrays.distinct_pairs(
            pair_ids,
            self.names[arrays.concat_ranges(self.offsets[rows], self.sizes[rows])],
        )
        return (
            self.sizes[left]
            + self.sizes[right]
            - np.bincount(union_pair_ids, minlength=len(left))
        )

    def overlap_matrix(self) -> np.ndarray:
        """Return the matrix of pairwise shared shingle counts. Only off-diagonal entries are meaningful."""
        is_shared = np.bincount(self.names) > 1
        shared_mask = is_shared[self.names]
        rows = self.rows[shared_mask]
        columns = (np.cumsum(is_shared) - 1)[self.names[shared_mask]]
        overlaps = np.zeros((len(self.sizes), len(self.sizes)))
        for block_start in range(0, is_shared.sum(), _MATRIX_COLUMNS):
            in_block = (columns >= block_start) & (
                columns < block_start + _MATRIX_COLUMNS
            )
            incidence = np.zeros(
                (len(self.sizes), min(_MATRIX_COLUMNS, is_shared.sum() - block_start)),
                np.float32,
            )
            incidence[rows[in_block], columns[in_block] - block_start] = 1
            overlaps += incidence @ incidence.T
        return overlaps


@dataclass(frozen=True)
class MinMaxHash:
    """Computes signatures of ``bands * band_values`` values from half as many permutations.

    With the defaults, the probability that two sets share no band is 1 in 8 million at similarity 0.8, and 1 in
    10 ** 10 at 0.85.
    """

    bands: int = 40
    band_values: int = 5
    seed: int = 0

    def signatures(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Return one signature column per set: all minima, then all maxima. Empty sets get an all-zero column."""
        num_permutations = (self.bands * self.band_values + 1) // 2
        # Multiplying by an odd number permutes the 32-bit integers.
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=num_permutations, dtype=np.uint32
            )
            | 1
        )
        shingle_hashes = (shingle_sets.hashes() >> 32).astype(np.uint32)
        is_nonempty = shingle_sets.sizes > 0
        starts = shingle_sets.offsets[:-1][is_nonempty]
        permuted = np.empty_like(shingle_hashes)
        extrema = np.empty((2, num_permutations, len(starts)), np.uint32)
        for i, multiplier in enumerate(multipliers):
            np.multiply(shingle_hashes, multiplier, out=permuted)
            np.minimum.reduceat(permuted, starts, out=extrema[0, i])
            np.maximum.reduceat(permuted, starts, out=extrema[1, i])
        signatures = np.zeros((2 * num_permutations, len(is_nonempty)), np.uint32)
        signatures[:, is_nonempty] = np.concatenate(extrema)
        return signatures[: self.bands * self.band_values]

    def buckets(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Return one row of LSH bucket keys per set, each hashed from a band's values and its index."""
        banded = self.signatures(shingle_sets).T.reshape(
            -1, self.bands, self.band_values
        )
        keys = np.tile(np.arange(self.bands, dtype=np.uint64) << 32, (len(banded), 1))
        for i in range(self.band_values):
            keys = (keys ^ keys >> 29 ^ banded[:, :, i]) * arrays.HASH_MULTIPLIER
        return keys.view(np.int64)

    def sign(self, texts: DataFrame, shingle_words: int) -> DataFrame:
        """Replace the ``text`` column with ``n_shingles`` and the LSH ``buckets``, one per band."""

        def hash_batches(batches: Batches) -> Iterator[Columns]:
            for batch in slice_batches(batches, "text"):
                shingle_sets = ShingleSets(batch["text"], shingle_words)
                buckets = arrays.list_array(
                    self.buckets(shingle_sets).ravel(),
                    np.arange(len(batch) + 1) * self.bands,
                )
                yield columns_of(batch) | {
                    "n_shingles": shingle_sets.sizes,
                    "buckets": buckets,
                }

        added_fields = StructType.fromDDL("n_shingles long, buckets array<long>")
        return map_batches(
            texts, hash_batches, StructType([*texts.drop("text").schema, *added_fields])
        )
