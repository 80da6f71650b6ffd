"""Session helpers: shared checkpoint folder and the settings the loader relies on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every executor must reach it, so it is read from the session and never
    invented here; a session without it is a configuration error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one intermediate result."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used where a value must stay fixed between two uses (positions, ids) and where
    a lost executor must not force recomputing a long plan. One job writes the
    table; later reads get column pruning and filter pushdown. (An RDD checkpoint
    would compute an unpersisted plan twice.)
    """
    path = work_path(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def use_document_json_rules(spark: SparkSession) -> None:
    """Accept repeated object keys in JSON documents, as a document store does (last wins)."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def list_files_in_few_tasks(spark: SparkSession) -> None:
    """Look up many files in a few tasks per core; by default Spark starts a task for each file."""
    tasks = 4 * spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(tasks))
