"""Spark session setup and the shared checkpoint directory for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # The indicators alone generate more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session for the CLI and tests. Jobs also accept any other session."""
    builder = SparkSession.builder.appName("barcast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder that all executors reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="barcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/barcast-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to Parquet so it is computed only once and survives executor loss."""
    path = new_checkpoint_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize `df` bucketed by `key`, so joins and windows on that key don't shuffle it.

    Input already split by `key` into `num_buckets` partitions produces one file per bucket.
    """
    spark = df.sparkSession
    table_name = f"barcast_{uuid.uuid4().hex}"
    df.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", path=new_checkpoint_path(spark, "table")
    )
    bucketed_df = spark.table(table_name)
    # The catalog entry only supplies bucketing metadata. Dropping it keeps the data files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for work bound by CPU time rather than data size.

    A cluster may scale up mid-job, so on clusters the shuffle partition count is a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, waiting for all of them before returning or raising."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
