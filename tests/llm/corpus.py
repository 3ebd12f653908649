"""Small synthetic corpora for testing the corpus operators."""

import base64
import os
import random
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderstrata.llm.bpe import DEFAULT_RANKS
from orderstrata.llm.queries import expected_rows_sql

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SYLLABLES = "ba be bo da de du fa fi ga go ka ke ku la le li ma mo na ne ni pa po ra re ru sa se ta ti va vo".split()

# Column names that the operators use internally.
CLASHING_NAMES = """
a b bucket buckets count cut digest docs document edits hash kept label lane leaks notes n_words number original payload
position rank row score shard size slot spans start text_hash tokens verdict host path cell leaf
""".split()


def generate_words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(num_words: int, seed: object) -> str:
    return " ".join(generate_words(num_words, seed))


def table(spark: SparkSession, rows, schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_documents(spark: SparkSession, rows) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def run_reference_sql(folder: Path, name: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for view in ("documents", "pages"):
            connection.execute(f"CREATE VIEW {view} AS FROM '{folder}/{view}.parquet'")
        return sorted(connection.sql(expected_rows_sql(name)).fetchall())


def get_ranks_path(name: str = DEFAULT_RANKS) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tiktoken_encoding(name: str = DEFAULT_RANKS) -> tiktoken.Encoding:
    lines = (
        line.split() for line in Path(get_ranks_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
