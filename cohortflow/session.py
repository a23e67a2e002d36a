"""Session helpers: the shared checkpoint folder, lineage cuts and recommended settings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage is cut there and streaming state lives there, so it must be visible to
    every executor.  Only a session that names none, such as a local trial run, gets
    one under its warehouse directory, and keeps it from then on.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_cohortflow_checkpoints"
        spark.conf.set("spark.checkpoint.dir", d)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    For intermediate results that several later steps read: they share one computation,
    later scans prune columns, and a lost executor costs no recomputation.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bound_python_batches(spark: SparkSession, size: str = "8m") -> None:
    """Hand rows to Python workers about ``size`` at a time, unless the session sets a size itself.

    Spark's own limit lets a batch of long texts take 64 MB, several times over in the JVM and
    in each worker.
    """
    if spark.conf.get(BATCH_SIZE, None) is None:
        spark.conf.set(BATCH_SIZE, size)


def work_folder(spark: SparkSession, name: str) -> str:
    """A folder for a job's own output and state, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}"
