"""Flat array representations of text columns, for vectorized processing of all documents in a batch.

Throughout, ``offsets`` has one more entry than there are rows: row ``i`` spans items ``offsets[i]:offsets[i + 1]``.
Null texts are treated as empty.
"""

import sys
from collections.abc import Callable
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd constant with well-mixed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def distinct_pairs(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs from two columns of non-negative 31-bit integers, in ascending order."""
    return sorted_pairs(high, low, at_most=1)


def sorted_pairs(
    high: np.ndarray, low: np.ndarray, at_most: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``distinct_pairs``, but keep up to ``at_most`` occurrences of each pair."""
    keys = np.sort(high.astype(np.int64) << 32 | low)
    keep_mask = np.ones(len(keys), bool)
    keep_mask[at_most:] = keys[at_most:] != keys[:-at_most]
    keys = keys[keep_mask]
    return keys >> 32, keys & 0xFFFFFFFF


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of all maximal runs of true values. Runs never cross row boundaries."""
    is_start, is_end = mask.copy(), mask.copy()
    is_start[1:] &= ~mask[:-1]
    is_end[:-1] &= ~mask[1:]
    non_empty = np.diff(offsets) > 0
    first_indices = offsets[:-1][non_empty]
    last_indices = offsets[1:][non_empty] - 1
    is_start[first_indices], is_end[last_indices] = (
        mask[first_indices],
        mask[last_indices],
    )
    return np.flatnonzero(is_start), np.flatnonzero(is_end) + 1


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the row offsets into ``lists.flatten()``."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def decode_utf8(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 bytes into code points and their byte offsets."""
    return code_points(data.tobytes().decode()), np.append(
        np.flatnonzero(data & 0xC0 != 0x80), len(data)
    )


@cache
def unicode_table(test: Callable[[pa.Array], pa.Array]) -> np.ndarray:
    """Build a lookup table by evaluating the Arrow character predicate ``test`` on every code point."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    codes[0xD800:0xE000] = 0
    data = np.frombuffer(codes.tobytes().decode("utf-32-le").encode(), np.uint8)
    return test(
        binary_array(data, decode_utf8(data)[1]).cast(pa.large_string())
    ).to_numpy(zero_copy_only=False)


class Words:
    """The words of a text column, as byte runs selected by a mask. ``starts`` and ``ends`` index into ``data``."""

    def __init__(
        self, data: np.ndarray, byte_offsets: np.ndarray, word_mask: np.ndarray
    ):
        self.data = data
        self.byte_offsets = byte_offsets
        self._inside = word_mask
        self.starts, self.ends = find_true_runs(word_mask, byte_offsets)
        self.offsets = np.searchsorted(self.starts, byte_offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace (space and U+0009 to U+000D)."""
        data, offsets = flatten_bytes(texts)
        return cls(data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        data, offsets = flatten_bytes(texts)
        codes, code_point_offsets = decode_utf8(data)
        return cls(
            data,
            offsets,
            np.repeat(
                unicode_table(pc.utf8_is_alpha).take(codes), np.diff(code_point_offsets)
            ),
        )

    @cached_property
    def values(self) -> pa.Array:
        return binary_array(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    @cached_property
    def _coded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    @property
    def distinct(self) -> pa.Array:
        return self._coded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """Each word's index in ``distinct``."""
        return self._coded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike ids, hashes are stable across batches."""
        distinct = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[self.ids]


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash for each n-gram of ``size`` consecutive hashes."""
    combined = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for shift in range(size):
        combined += hashes[shift : shift + len(combined)]
        combined *= HASH_MULTIPLIER
    return combined


def ngram_ids(ids: np.ndarray, size: int) -> np.ndarray:
    """Return an id for each n-gram of ``size`` consecutive ids. N-grams share an id if and only if they are equal.

    Uses prefix doubling: an n-gram's id is derived from the ids of its two halves, which may overlap (Karp, Miller
    and Rosenberg, 1972).
    """
    current_size = 1
    while current_size < size:
        step = min(current_size, size - current_size)
        ids = (
            pa.array(ids[:-step].astype(np.int64) << 32 | ids[step:])
            .dictionary_encode()
            .indices.to_numpy()
        )
        current_size += step
    return ids
