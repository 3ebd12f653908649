"""Rank-based byte-pair encoding (BPE) merges, vectorized over batches of pre-tokens (pieces)."""

import base64
import heapq
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from orderstrata.llm import text_arrays as arrays

# Each vectorized pass applies one merge per piece, so the cost is quadratic in piece length. Longer pieces use a heap.
MAX_ARRAY_PIECE_BYTES = 96
# Frequent pieces appear early, so there is no eviction: a full cache stops accepting entries.
MAX_CACHED_PIECES = 250_000

_NO_MERGE = (1 << 31) - 1


class Vocabulary:
    """A BPE vocabulary in which a token's rank is its id. Lookup tables and the cache are built lazily per process."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self._ranks = ranks

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty byte strings, returning the token ids and their offsets."""
        ids, offsets, indices = self._encode_distinct(pieces)
        counts = np.diff(offsets)[indices]
        return ids[
            arrays.concat_ranges(offsets[indices], counts)
        ], arrays.lengths_to_offsets(counts)

    def count(self, pieces: pa.Array) -> np.ndarray:
        """Return the token count of each piece."""
        _, offsets, indices = self._encode_distinct(pieces)
        return np.diff(offsets)[indices]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode token ids into bytes and offsets. Raises ``IndexError`` for an out-of-vocabulary id."""
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("A token id is not in the vocabulary")
        return arrays.flatten_bytes(tokens)

    @cached_property
    def _tokens(self) -> pa.Array:
        by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.large_binary()
        )

    @cached_property
    def _cache(self) -> dict[bytes, bytes]:
        """Packed token ids by piece. A piece in the vocabulary maps to its own id, even if no merges produce it."""
        return {token: np.int32(rank).tobytes() for token, rank in self._ranks.items()}

    @cached_property
    def _pairs(self) -> tuple[pd.Index, np.ndarray]:
        """Lookup table from id pairs to merged token ids, with a trailing sentinel for pairs that do not merge."""
        ranks = self._ranks
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        keys = np.array(list(merges), np.uint64) * arrays.HASH_MULTIPLIER
        return pd.Index(keys), np.array([*merges.values(), _NO_MERGE], np.int64)

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, tokens = self._pairs
        return tokens[
            keys.get_indexer(
                (left << 32 | right).view(np.uint64) * arrays.HASH_MULTIPLIER
            )
        ]

    def _encode_distinct(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids and offsets of the distinct pieces, and the dictionary index of each input piece."""
        dict_array = pieces.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        packed = list(map(self._cache.get, distinct))
        cache_misses = np.array(
            [index for index, ids in enumerate(packed) if ids is None], np.int64
        )
        is_long = (
            np.diff(arrays.flatten_bytes(dict_array.dictionary)[1])[cache_misses]
            > MAX_ARRAY_PIECE_BYTES
        )
        for index in cache_misses[is_long]:
            packed[index] = self._merge_with_heap(distinct[index])
        short_indices = cache_misses[~is_long]
        merged = self._merge_in_passes(dict_array.dictionary.take(short_indices))
        for index, ids in zip(short_indices.tolist(), merged, strict=True):
            packed[index] = ids
        if len(self._cache) < len(self._ranks) + MAX_CACHED_PIECES:
            self._cache.update(zip(distinct[short_indices], merged, strict=True))
        offsets = arrays.lengths_to_offsets(
            np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        )
        return (
            np.frombuffer(b"".join(packed), np.int32),
            offsets,
            dict_array.indices.to_numpy(),
        )

    def _merge_in_passes(self, pieces: pa.Array) -> list[bytes]:
        """Merge the leftmost lowest-rank pair of every piece in each pass, finalizing pieces with no merges left."""
        data, piece_offsets = arrays.flatten_bytes(pieces)
        tokens = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int64
        )[data]
        ranks = self._merged(tokens, np.roll(tokens, -1))
        ranks[piece_offsets[1:] - 1] = _NO_MERGE
        starts = np.arange(len(data))
        lengths = np.diff(piece_offsets)
        output_ids = np.full(len(data), -1, np.int32)
        while len(lengths):
            offsets = arrays.lengths_to_offsets(lengths)
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best_pairs >> 32 != _NO_MERGE
            is_active = np.repeat(has_merge, lengths)
            finished = np.flatnonzero(~is_active)
            output_ids[starts[finished]] = tokens[finished]

            merge_pos = best_pairs[has_merge] & 0xFFFFFFFF
            tokens[merge_pos], ranks[merge_pos], is_active[merge_pos + 1] = (
                ranks[merge_pos],
                _NO_MERGE,
                False,
            )
            inner_pos = merge_pos[merge_pos + 2 < offsets[1:][has_merge]]
            ranks[inner_pos] = self._merged(tokens[inner_pos], tokens[inner_pos + 2])
            inner_pos = merge_pos[merge_pos > offsets[:-1][has_merge]]
            ranks[inner_pos - 1] = self._merged(
                tokens[inner_pos - 1], tokens[inner_pos]
            )
            active = np.flatnonzero(is_active)
            tokens = tokens[active]
            ranks = ranks[active]
            starts = starts[active]
            lengths = lengths[has_merge] - 1
        packed = output_ids[output_ids >= 0].tobytes()
        packed_offsets = 4 * arrays.lengths_to_offsets(output_ids >= 0)[piece_offsets]
        return [packed[start:end] for start, end in pairwise(packed_offsets.tolist())]

    def _merge_with_heap(self, piece: bytes) -> bytes:
        """Apply BPE merges to one piece in O(n log n). Tokens form a doubly linked list indexed by start offset."""
        ranks, size = self._ranks, len(piece)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap = [
            (ranks[piece[i : i + 2]], i, i + 2)
            for i in range(size - 1)
            if piece[i : i + 2] in ranks
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = next_start[start]
            if middle is None or next_start[middle] != end:
                continue
            next_start[start], next_start[middle], prev_start[end] = end, None, start
            for left, right in ((prev_start[start], end), (start, next_start[end])):
                if left >= 0 and right <= size and piece[left:right] in ranks:
                    heapq.heappush(heap, (ranks[piece[left:right]], left, right))
        ids = [
            ranks[piece[start:end]]
            for start, end in enumerate(next_start[:size])
            if end is not None
        ]
        return np.array(ids, np.int32).tobytes()
