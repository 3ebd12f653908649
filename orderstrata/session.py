"""Spark session setup and shared storage for job data that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Query results do not depend on session settings.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Every micro-batch generates the same several hundred classes; the default cache size of 100 forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression dominates the planning time of small micro-batches.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Adaptive query execution regenerates the full plan description after every stage, even with the Spark UI disabled.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings`` merged over the defaults. Omit ``master`` when using spark-submit."""
    builder = SparkSession.builder.appName("orderstrata").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions may fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that the whole cluster can reach"
            )
        folder = tempfile.mkdtemp(prefix="orderstrata-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_work_folder(spark: SparkSession, target: str | None = None) -> str:
    """Return ``target`` if given, otherwise a unique path under the shared folder."""
    return target or f"{get_shared_folder(spark)}/orderstrata-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, preserving partitioning and ordering."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialized(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared folder and read it back.

    Unlike a checkpoint, a table has a known size. Iterative plans need this because size estimates multiply per join.
    """
    path = resolve_work_folder(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of the block, so joins in it are planned with actual size statistics."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, wait for all of them and raise the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
