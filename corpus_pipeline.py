"""Corpus pipeline: toxicity filtering, near-deduplication, substring deduplication, decontamination and BPE encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. Every stage except the last preserves the columns of ``docs``, including any besides ``doc_id`` and ``text``.
Null and empty texts pass through every stage and encode to zero tokens. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstrata.llm.bpe import Tokenizer
from orderstrata.llm.decontamination import Decontaminator
from orderstrata.llm.near_dedup import NearDuplicates
from orderstrata.llm.queries import read_documents, read_table, fit_toxicity_model
from orderstrata.llm.substring_dedup import remove_repeated_spans
from orderstrata.llm.tables import scratch_tables
from orderstrata.session import materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose restored text scores at least 0.3 for toxicity. Null or duplicate IDs do not affect scores."""
    return fit_toxicity_model(spark, docs, sf_dir).keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster, with one row per ID. Rows with a null ID are kept."""
    return NearDuplicates().keep_one_each(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that also occur in a document with a smaller ID.

    Documents with every word removed are dropped, and ``n_chars`` is recomputed for shortened ones. All other rows,
    including every row with a null ID, are unchanged.
    """
    deduplicated = remove_repeated_spans(docs).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        length = F.length("document.text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_removed") > 0, length).otherwise(
            F.col("document.n_chars")
        )
        deduplicated = deduplicated.withColumn(
            "document", F.col("document").withField("n_chars", n_chars)
        )
    return deduplicated.select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Rows with null or duplicate IDs are checked independently."""
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).keep_clean(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``token_ids`` and the SHA-256 of the decoded bytes."""
    encoded = Tokenizer(spark).encode(docs, with_decoded=True)
    return encoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialized(final_stage(spark, docs, sf_dir))
