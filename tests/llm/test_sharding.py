import random
import zlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderstrata.llm.queries import document_shards
from orderstrata.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import create_documents, generate_text, with_clashing_columns


def compute_shard_skew(assignments: pd.DataFrame) -> dict[str, float]:
    """Return the fraction by which the largest shard exceeds the mean, for each of size, tokens and rows."""
    totals = (
        assignments.assign(rows=1).groupby("shard")[["size", "tokens", "rows"]].sum()
    )
    return (totals.max() / totals.mean() - 1).to_dict()


def assert_contiguous_slots(assignments: pd.DataFrame) -> None:
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_balances_size_tokens_and_rows_for_heterogeneous_documents(spark):
    rng = random.Random(1)
    text_factories = (
        lambda: "x " * rng.randint(1, 300),
        lambda: "y" * rng.randint(1, 900),
        lambda: "",
    )
    texts = [f"{i % 2_500} {rng.choice(text_factories)()}" for i in range(3_000)]
    assignments = assign_shards(create_documents(spark, enumerate(texts)), 6).toPandas()
    assert (
        sorted(assignments.doc_id) == list(range(3_000))
        and max(compute_shard_skew(assignments).values()) < 0.03
    )
    assert (
        assignments.groupby(assignments.doc_id.map(texts.__getitem__))
        .shard.nunique()
        .max()
        == 1
    )
    assert_contiguous_slots(assignments)


def test_splits_only_duplicate_groups_too_large_for_one_shard(spark):
    texts = (
        [generate_text(20, "hot")] * 1_000
        + [generate_text(20, "large")] * 200
        + [generate_text(20, seed) for seed in range(1_800)]
    )
    docs = create_documents(spark, enumerate(texts))
    assignments = assign_shards(docs, 8).toPandas().set_index("doc_id").sort_index()
    assert (
        assignments.shard[:1_000].nunique() == 8
        and assignments.shard[1_000:1_200].nunique() == 1
    )
    assert (
        compute_shard_skew(assignments)["size"] < 0.005
        and max(compute_shard_skew(assignments).values()) < 0.03
    )
    assert_contiguous_slots(assignments)
    assert (
        assign_shards(docs.repartition(7), 8)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
        .equals(assignments)
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_distributes_heavily_duplicated_row_across_shards(spark, tiny_slices, doc_id):
    docs = create_documents(
        spark,
        [(doc_id, generate_text(20, "hot"))] * 1_000
        + [(i, generate_text(20, i)) for i in range(2_000)],
    )
    assignments = (
        assign_shards(docs, 8)
        .toPandas()
        .sort_values(["shard", "slot"], ignore_index=True)
    )
    assert (
        len(assignments) == 3_000
        and max(compute_shard_skew(assignments).values()) < 0.03
    )
    assert_contiguous_slots(assignments)
    repartitioned = assign_shards(docs.repartition(7), 8).toPandas()
    assert repartitioned.sort_values(["shard", "slot"], ignore_index=True).equals(
        assignments
    )


def test_assigns_slots_to_all_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (None, "a b"),
        (None, None),
        (4, "long " * 200_000),
    ]
    assignments = assign_shards(
        with_clashing_columns(create_documents(spark, rows)), 3
    ).toPandas()
    assert sorted(assignments["size"]) == [16, 16, 16, 18, 18, 19, 1_000_016]
    assert sorted(assignments.tokens) == [0, 0, 0, 1, 1, 2, 200_000]
    assert_contiguous_slots(assignments)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_documents(spark, []), 4, tokens=F.lit(None)).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        assign_shards(create_documents(spark, []), 0)


def test_writes_complete_rows_in_slot_order(spark, tmp_path):
    docs = with_clashing_columns(
        create_documents(
            spark, [(doc_id, generate_text(9, doc_id)) for doc_id in range(60)]
        )
    )
    write_shards(docs, str(tmp_path / "shards"), 3)
    assert sorted(
        spark.read.parquet(str(tmp_path / "shards")).select("document.*").collect()
    ) == sorted(docs.collect())
    slots = list(pd.read_parquet(tmp_path / "shards" / "shard=1").slot)
    assert slots == list(range(len(slots)))


def test_splits_sample_corpus_into_forty_balanced_shards(spark, data_root):
    assignments = (
        document_shards(spark, str(data_root / "sf0.1"))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    texts = (
        pd.read_parquet(data_root / "sf0.1" / "documents.parquet")
        .set_index("doc_id")
        .sort_index()
        .text
    )
    assert list(assignments.text_crc32) == [zlib.crc32(text.encode()) for text in texts]
    assert (
        assignments.shard.nunique() == 40
        and assignments.groupby(texts).shard.nunique().max() == 1
    )
    assert (
        compute_shard_skew(assignments)["size"] < 0.005
        and max(compute_shard_skew(assignments).values()) < 0.03
    )
    assert_contiguous_slots(assignments)
