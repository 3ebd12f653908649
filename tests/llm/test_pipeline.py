from pyspark.sql import functions as F

import corpus_pipeline
from orderstrata.session import materialized
from tests.llm.corpus import (
    create_documents,
    generate_text,
    table,
    tiktoken_encoding,
    with_clashing_columns,
)


def write_tables(spark, folder, docs, labels, benchmark_items) -> None:
    docs.write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # Every fifth document among the first 100 synthetic texts contains an insult.
    texts = {
        doc_id: generate_text(80, doc_id) + " idiot" * (doc_id % 5 == 0)
        for doc_id in range(100)
    }
    passage = generate_text(60, "passage")
    benchmark_text = generate_text(20, "item")
    texts |= {
        100: generate_text(80, 5),
        101: f"{texts[1]} and more",
        102: f"{generate_text(40, 'a')}\n{passage}",
        103: f"{passage}\n{generate_text(40, 'b')}",
        104: f"{generate_text(40, 'c')} {benchmark_text}",
        105: None,
        106: "",
        107: passage,
        108: generate_text(100_000, "long"),
        None: "no id",
    }
    docs = create_documents(spark, [*texts.items(), (2, texts[2])])
    docs = with_clashing_columns(docs).withColumn("n_chars", F.length("text"))
    write_tables(
        spark,
        tmp_path,
        docs,
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100)],
        [(1, benchmark_text)],
    )

    remaining_ids, schema = set(texts), docs.dtypes
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(0, 100, 5), [101], [107], [104]], strict=False
    ):
        docs, remaining_ids = materialized(
            stage(spark, docs, str(tmp_path))
        ), remaining_ids.difference(dropped_ids)
        assert (
            docs.dtypes == schema
            and {row.doc_id for row in docs.collect()} == remaining_ids
        )
    assert docs.filter("n_chars <> length(text)").isEmpty()

    texts[103] = generate_text(40, "b")
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(encoded) == len(remaining_ids)
    assert {row.doc_id: row.token_ids for row in encoded} == {
        doc_id: tiktoken_encoding().encode_ordinary(texts[doc_id] or "")
        for doc_id in remaining_ids
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, create_documents(spark, []), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_drops_long_fully_contaminated_document_without_oom(spark, tmp_path):
    benchmark_text = generate_text(40, "item")
    docs = create_documents(
        spark,
        [(1, " ".join([benchmark_text] * 500)), (2, generate_text(20_000, "clean"))],
    )
    write_tables(spark, tmp_path, docs, [], [(1, benchmark_text)])
    assert [
        row.doc_id
        for row in corpus_pipeline.drop_contaminated(
            spark, docs, str(tmp_path)
        ).collect()
    ] == [2]
