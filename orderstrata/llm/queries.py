"""Ready-to-run corpus queries. Each takes a SparkSession and the input table directory, and returns a DataFrame."""

from datetime import UTC, datetime
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstrata.llm import warc
from orderstrata.llm.bpe import Tokenizer
from orderstrata.llm.decontamination import Decontaminator
from orderstrata.llm.near_dedup import NearDuplicates
from orderstrata.llm.neighbours import TreeIndex
from orderstrata.llm.sharding import assign_shards
from orderstrata.llm.substring_dedup import remove_repeated_spans
from orderstrata.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from orderstrata.llm.url_filter import classify_urls, create_rule_table
from orderstrata.session import resolve_work_folder

SMALL_FILE_BYTES = 128 << 20

# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if a few small input files would leave most cores idle."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if (
        2 * len(docs.inputFiles()) < parallelism
        and docs.filter(f"_metadata.file_size > {SMALL_FILE_BYTES}").isEmpty()
    ):
        return docs.repartition(parallelism)
    return docs


def expected_rows_sql(name: str) -> str:
    """Load the reference DuckDB SQL that computes the expected rows of query ``name`` from the input tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout split, whose labels must not be used for training."""
    return F.expr("crc32(string(doc_id)) % 4 <=> 2")


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    return ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts."""
    sharded = assign_shards(
        read_documents(spark, data_dir),
        shards,
        carry=F.expr("crc32(coalesce(text, ''))"),
    )
    annotated = sharded.selectExpr(
        "*", "carried AS text_crc32", "'bytes' AS law", "int(NULL) AS grown_shard"
    )
    return annotated.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "tokens"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the crawl policy allows each page, using its URL and falling back to its aliases."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to the new directory ``target``, then read them back and return record metadata."""
    output_dir = resolve_work_folder(spark, target)
    warc.write_archives(
        read_table(spark, data_dir, "pages"), output_dir, datetime.now(UTC)
    )
    headers = F.col("headers")
    return warc.read_archives(spark, output_dir).select(
        headers[warc.PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha1("payload"), "declared_sha1").alias("payload_digest"),
        "record_type",
        headers[warc.REFERRED_PAGE_ID_FIELD.lower()].cast("long").alias("refers_to"),
    )


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans that occur in earlier documents, and return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    normalized = F.regexp_replace(
        F.coalesce("document.text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return deduplicated.select(
        "document.doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    score = fit_toxicity_model(spark, docs, data_dir).score()
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return TreeIndex(vectors).nearest(vectors.filter("vec_id % 100 = 0"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, verbatim or with altered numbers, names and units."""
    return Decontaminator(read_table(spark, data_dir, "benchmark")).report(
        read_documents(spark, data_dir)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 4-word shingles and an 80% Jaccard threshold."""
    return NearDuplicates(shingle_words=4).classes(read_documents(spark, data_dir))


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return its token count and hashes of the token ids and decoded bytes."""
    encoded = Tokenizer(spark, ranks_path).encode(
        read_documents(spark, data_dir), with_decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


QUERIES = {
    query.__name__: query
    for query in (
        document_shards,
        url_verdicts,
        archive_round_trip,
        passage_removal,
        toxicity_scores,
        nearest_embeddings,
        benchmark_contamination,
        near_duplicate_classes,
        token_round_trip,
    )
}
