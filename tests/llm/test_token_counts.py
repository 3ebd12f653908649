import random

import pytest
from pyspark.sql import functions as F

from orderstrata.llm.bpe import Tokenizer
from orderstrata.llm.token_counts import TokenCounter
from orderstrata.session import materialized
from tests.llm.corpus import (
    create_documents,
    generate_text,
    table,
    tiktoken_encoding,
    with_clashing_columns,
)

EDIT_LOG_SCHEMA = "doc_id long, seq long, start long, length long, replacement string"
TEXT_FRAGMENTS = [*"' s 'll re the é 世界 🙂 12 . !".split(), " ", "  ", "\n", "\n\n"]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark)


def count(text: str) -> int:
    return len(tiktoken_encoding().encode_ordinary(text))


def assert_index_consistent(index, texts: dict[int, str]) -> None:
    """Assert that each leaf's token count matches its text segment and each internal node sums its children."""
    rows = index.collect()
    assert {row.doc_id: row.text for row in rows} == texts and all(
        row.n_tokens == count(row.text) for row in rows
    )
    for row in rows:
        n_leaves, start = len(row.char_sums) // 2, 0
        for sums in (row.char_sums, row.token_sums):
            assert all(
                sums[node] == sums[2 * node] + sums[2 * node + 1]
                for node in range(1, n_leaves)
            )
        for n_chars, n_tokens in zip(
            row.char_sums[n_leaves:], row.token_sums[n_leaves:], strict=True
        ):
            assert n_tokens == count(row.text[start : start + n_chars])
            start += n_chars
        assert start == len(row.text)


@pytest.mark.parametrize("leaf_chars", [1, 16])
def test_counts_stay_exact_across_batches_of_random_edits(spark, tokenizer, leaf_chars):
    rng = random.Random(leaf_chars)
    texts = {
        doc_id: "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 60)))
        for doc_id in range(400)
    }
    counter = TokenCounter(tokenizer, leaf_chars)
    index = materialized(counter.index(create_documents(spark, texts.items())))
    assert_index_consistent(index, texts)
    for _ in range(3):
        edits = []
        for seq, doc_id in enumerate(rng.choices(list(texts), k=900)):
            start = rng.randint(0, len(texts[doc_id]))
            length = rng.choice([0, 0, 1, 2, 9, 200])
            replacement = "".join(
                rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 0, 1, 1, 2, 70]))
            )
            texts[doc_id] = (
                texts[doc_id][:start] + replacement + texts[doc_id][start + length :]
            )
            edits.append((doc_id, seq, start, length, replacement))
        index = materialized(
            counter.replay(
                index, table(spark, edits[::-1] + edits[:9], EDIT_LOG_SCHEMA)
            )
        )
        assert_index_consistent(index, texts)


def test_small_edit_to_long_text_reencodes_few_characters(spark, tokenizer):
    text = generate_text(300_000, "long")
    counter = TokenCounter(tokenizer)
    edits = F.expr("array(struct(1000000, 3, 'new words'))")
    row = counter.edit(
        counter.index(create_documents(spark, [(1, text)])), edits
    ).first()
    assert (row.n_tokens_before, row.n_tokens) == (
        count(text),
        count(f"{text[:1_000_000]}new words{text[1_000_003:]}"),
    )
    assert 0 < row.reencoded_chars < 3 * counter.leaf_chars


def test_replays_long_edit_log_in_bounded_passes(spark, tokenizer, tiny_slices):
    rng = random.Random(0)
    counter = TokenCounter(tokenizer, leaf_chars=16)
    original_texts = {doc_id: generate_text(40, doc_id) for doc_id in range(5)}
    texts, edits = dict(original_texts), []
    for seq, doc_id in enumerate([0] * 25 + [1] * 11 + [2]):
        start = rng.randint(0, len(texts[doc_id]))
        replacement = rng.choice(TEXT_FRAGMENTS)
        texts[doc_id] = texts[doc_id][:start] + replacement + texts[doc_id][start + 2 :]
        edits.append((doc_id, seq or None, start, 2, replacement))
    index = counter.index(create_documents(spark, original_texts.items()))
    edited = counter.replay(
        index, table(spark, edits[::-1] + edits, EDIT_LOG_SCHEMA), edits_per_pass=10
    )
    assert_index_consistent(edited, texts)
    assert sorted(
        (row.doc_id, row.n_tokens_before, row.reencoded_chars > 0)
        for row in edited.collect()
    ) == [(doc_id, count(text), doc_id < 3) for doc_id, text in original_texts.items()]


def test_handles_edge_case_rows_and_edits(spark, tokenizer):
    counter = TokenCounter(tokenizer)
    rows = [(1, None), (2, "abc"), (2, "abc"), (3, "abc"), (None, "kept"), (4, "")]
    docs = with_clashing_columns(create_documents(spark, rows))
    edits = [
        (1, 1, 5, 5, "new"),
        (2, 1, -2, 3, None),
        (2, 2, 99, None, "!"),
        (3, 1, None, 1, "x"),
        (3, None, 1, -1, "-"),
    ]
    edits += [(9, 1, 0, 0, "x"), (None, 1, 0, 9, "")]
    edited = counter.replay(
        counter.index(docs), table(spark, edits, EDIT_LOG_SCHEMA)
    ).collect()
    assert sorted(row.text for row in edited) == [
        "",
        "a-bc",
        "bc!",
        "bc!",
        "kept",
        "new",
    ]
    assert all(row.n_tokens == count(row.text) for row in edited)
    assert (
        counter.replay(
            counter.index(docs.limit(0)), table(spark, edits, EDIT_LOG_SCHEMA)
        ).collect()
        == []
    )
