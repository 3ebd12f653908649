import hashlib
import random
import sys
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from orderstrata.llm.bpe import DEFAULT_RANKS, Tokenizer
from orderstrata.llm.pair_merging import Vocabulary
from orderstrata.llm.pretokens import Pretokens
from orderstrata.llm.queries import token_round_trip
from tests.llm.corpus import (
    SPLIT_PATTERN,
    create_documents,
    generate_text,
    get_ranks_path,
    tiktoken_encoding,
    with_clashing_columns,
)


def encode_to_token_ids(texts: list[str], name: str = DEFAULT_RANKS) -> list[list[int]]:
    pretokens = Pretokens.of(pa.array(texts, pa.string()))
    token_ids, offsets = Vocabulary.read(get_ranks_path(name)).encode(pretokens.pieces)
    return [
        token_ids[start:end].tolist()
        for start, end in pairwise(offsets[pretokens.offsets])
    ]


def test_pretokenization_matches_regex_for_all_short_strings():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'slre1! \n", repeat=length)
    ]
    pretokens = Pretokens.of(pa.array(texts))
    pieces = pretokens.pieces.cast(pa.string()).to_pylist()
    assert [pieces[start:end] for start, end in pairwise(pretokens.offsets)] == [
        regex.findall(SPLIT_PATTERN, text) for text in texts
    ]


@pytest.mark.parametrize("name", [DEFAULT_RANKS, "byte_bpe_50k.tiktoken"])
def test_token_ids_match_tiktoken(name):
    rng = random.Random(5)
    fragments = [
        *"'s 'll 'RE the ing é ß 世界 🙂 ٣ ½ 1 ... <|endoftext|>".split(),
        *" \n\t\xa0\x1c\x85\0",
        "  ",
        "\r\n",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1_000)
    ]
    texts += ["a" * length for length in range(90, 104)] + [
        " " * 3_000,
        "世界你好" * 700,
        generate_text(2_000, 1).replace(" ", ""),
    ]
    assert encode_to_token_ids(texts, name) == tiktoken_encoding(
        name
    ).encode_ordinary_batch(texts)


def test_character_classes_match_tiktoken_across_unicode_planes():
    code_points = [
        cp
        for cp in [*range(0x3100), *range(0x3100, sys.maxunicode, 37)]
        if not 0xD800 <= cp < 0xE000
    ]
    texts = [f"a{chr(cp)}'s {chr(cp)}1" for cp in code_points]
    assert encode_to_token_ids(texts) == [
        tiktoken_encoding().encode_ordinary(text) for text in texts
    ]


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "né 🙂\n"),
        (3, generate_text(250_000, "long")),
    ]
    tokenizer = Tokenizer(spark, get_ranks_path())
    encoded_df = tokenizer.encode(
        with_clashing_columns(create_documents(spark, rows)),
        with_offsets=True,
        with_decoded=True,
    )
    for (doc_id, text), row in zip(
        rows, encoded_df.withColumn("again", tokenizer.decoded()).collect(), strict=True
    ):
        assert (row.doc_id, row.token_ids) == (
            doc_id,
            tiktoken_encoding().encode_ordinary(text or ""),
        )
        assert row.decoded == row.again == (
            text or ""
        ).encode() and row.n_tokens == len(row.token_ids)
        tokens = [
            row.decoded[start:end]
            for start, end in pairwise([*row.token_starts, len(row.decoded)])
        ]
        assert tokens == tiktoken_encoding().decode_tokens_bytes(row.token_ids)
    assert tokenizer.encode(create_documents(spark, [])).collect() == []


def test_invalid_utf8_bytes_are_replaced(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"), F.expr("string(X'61FF62') AS text")
    )
    assert (
        Tokenizer(spark).encode(docs, with_decoded=True).first().decoded.decode()
        == "a\N{REPLACEMENT CHARACTER}b"
    )


def test_rejects_unknown_ids_and_incomplete_vocabularies():
    with pytest.raises(IndexError):
        Vocabulary.read(get_ranks_path()).decode(np.array([50_256]))
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})


def test_sample_corpus_digests_match_tiktoken(spark, data_root):
    expected = []
    for row in pd.read_parquet(data_root / "sf0.01" / "documents.parquet").itertuples():
        token_ids = tiktoken_encoding().encode_ordinary(row.text)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), row.text)
        )
        expected.append((row.doc_id, len(token_ids), *digests))
    assert sorted(
        token_round_trip(spark, str(data_root / "sf0.01")).collect()
    ) == sorted(expected)
