"""Byte-level BPE encoding and decoding of a corpus in a single pass, without a shuffle.

Token IDs match tiktoken's output for the same ranks and the GPT-2 pattern, without special tokens.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstrata.llm import text_arrays as arrays
from orderstrata.llm.pair_merging import Vocabulary
from orderstrata.llm.pretokens import Pretokens
from orderstrata.llm.tables import select_texts
from orderstrata.llm.tasks import (
    Batches,
    Columns,
    slice_batches,
    map_batches,
    prepare_workers,
)

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"


class Tokenizer:
    """BPE tokenizer backed by a ``.tiktoken`` ranks file, by default the multilingual one in ``TOKENIZER_DIR``.

    The file is read only on the driver, and the ranks are broadcast to the executors.
    """

    def __init__(self, spark: SparkSession, ranks_path: str | None = None):
        prepare_workers(spark)
        path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        self.vocabulary = spark.sparkContext.broadcast(Vocabulary.read(path))

    def encode(
        self, docs: DataFrame, with_offsets: bool = False, with_decoded: bool = False
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` and ``token_ids`` for every input row, regardless of its ID.

        Null text is treated as empty. ``with_offsets`` adds ``token_starts``, the byte offset of each token in the
        text. ``with_decoded`` adds the ``decoded`` bytes, allowing a round-trip check without a second pass.
        """
        vocabulary = self.vocabulary

        def encode_batches(batches: Batches) -> Iterator[Columns]:
            for batch in slice_batches(batches, "text"):
                pretokens = Pretokens.of(batch["text"])
                ids, piece_offsets = vocabulary.value.encode(pretokens.pieces)
                doc_offsets = piece_offsets[pretokens.offsets]
                token_counts = np.diff(doc_offsets)
                columns = {
                    "doc_id": batch["doc_id"],
                    "n_tokens": token_counts,
                    "token_ids": arrays.list_array(ids, doc_offsets),
                }
                if with_offsets or with_decoded:
                    decoded_bytes, byte_offsets = vocabulary.value.decode(ids)
                    token_starts = byte_offsets[:-1] - np.repeat(
                        byte_offsets[doc_offsets[:-1]], token_counts
                    )
                    columns["token_starts"] = arrays.list_array(
                        token_starts, doc_offsets
                    )
                    columns["decoded"] = arrays.binary_array(
                        decoded_bytes, byte_offsets[doc_offsets]
                    )
                yield columns

        schema = "doc_id long, n_tokens long, token_ids array<int>"
        schema += (
            ", token_starts array<int>" * with_offsets
            + ", decoded binary" * with_decoded
        )
        return map_batches(select_texts(docs), encode_batches, schema)

    def decoded(self, ids_col: str = "token_ids") -> Column:
        """Decode token ID arrays to bytes. A null array is treated as empty; a null or unknown ID fails the job."""
        vocabulary = self.vocabulary

        def decode_batch(ids: pa.Array) -> pa.Array:
            decoded_bytes, byte_offsets = vocabulary.value.decode(ids.flatten())
            return arrays.binary_array(
                decoded_bytes, byte_offsets[arrays.list_offsets(ids)]
            ).cast(pa.binary())

        return F.arrow_udf(decode_batch, "binary")(ids_col)
