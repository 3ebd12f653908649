import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderstrata.llm.minhash import MinMaxHash, ShingleSets
from orderstrata.llm.near_dedup import NearDuplicates
from orderstrata.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    create_documents,
    generate_text,
    run_reference_sql,
    with_clashing_columns,
    generate_words,
)


def cluster_by_brute_force(texts: dict[int, str], shingle_size: int) -> dict[int, int]:
    shingles = {
        doc_id: set(zip(*(text.split()[i:] for i in range(shingle_size)), strict=False))
        for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    component_ids = {doc_id: doc_id for doc_id in texts}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    shingle_sets = ShingleSets(pa.array(["a b c", "b c d"]), 1)
    signatures = (
        MinMaxHash(bands=10, band_values=2, seed=seed).signatures(shingle_sets)
        for seed in range(2_000)
    )
    estimates = np.array(
        [np.mean(matrix[:, 0] == matrix[:, 1]) for matrix in signatures]
    )
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.8 * (0.5 * 0.5 / 20)


@pytest.mark.parametrize("block_load", [2_000, 100_000])
def test_classes_match_brute_force_on_chains_dense_clusters_and_shared_passages(
    spark, block_load
):
    rng = random.Random(4)

    def mutate_words(words: list[str], num_edits: int) -> str:
        positions = rng.sample(range(len(words)), num_edits)
        return " ".join(
            f"new{rng.randrange(2)}" if pos in positions else word
            for pos, word in enumerate(words)
        )

    chain_words = generate_words(400, "chain")
    texts = [
        " ".join(chain_words[start : start + 93])
        for start in (0, 10, 20, 30, 41, 51, 61, 72)
    ]
    texts += [
        mutate_words(generate_words(60, "cloud"), rng.randint(1, 3)) for _ in range(120)
    ]
    texts += [
        mutate_words(generate_words(200, "close"), rng.randint(0, 1)) for _ in range(60)
    ]
    texts += [
        f"{generate_text(60, 'passage')} {generate_text(rng.randint(4, 30), seed)}"
        for seed in range(80)
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    actual = (
        NearDuplicates(4, block_load=block_load)
        .classes(create_documents(spark, texts.items()))
        .collect()
    )
    assert {row.doc_id: row.component_id for row in actual} == cluster_by_brute_force(
        texts, 4
    )


def test_deduplicates_edge_case_rows(spark):
    long_text = generate_text(150_000, "long")
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Two  words"),
        (6, "two\tWORDS "),
        (7, "two words more"),
    ]
    rows += [
        (8, "É"),
        (9, "é"),
        (10, long_text),
        (11, f"{long_text} tail"),
        (9, "é"),
        (None, "two words"),
    ]
    docs = with_clashing_columns(create_documents(spark, rows))
    shingle_counts = [0, 0, 0, 0, 1, 1, 1, 1, 1, 149_996, 149_997]
    root_ids = [1, 2, 3, 4, 5, 5, 7, 8, 9, 10, 10]
    expected = [
        (doc_id, count, root_id, doc_id == root_id)
        for doc_id, (count, root_id) in enumerate(
            zip(shingle_counts, root_ids, strict=True), 1
        )
    ]
    assert sorted(NearDuplicates().classes(docs).collect()) == expected
    deduplicated_df = NearDuplicates().keep_one_each(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        9,
        10,
    ]


def test_empty_input_has_no_classes(spark):
    assert NearDuplicates().classes(create_documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, data_root):
    actual = sorted(near_duplicate_classes(spark, str(data_root / "sf0.01")).collect())
    assert actual == run_reference_sql(data_root / "sf0.01", "near_duplicate_classes")
