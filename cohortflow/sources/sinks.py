"""Sinks: replace a table, replace one partition, export a report, keep a keyed history.

Writes are idempotent so a job can be rerun after a stop: whole-table writes
overwrite, partitioned writes replace only the partitions present in the data
(dynamic partition overwrite, committed per job), and the keyed history merges
by key so a rerun replaces rows instead of adding them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.functions.dates import format_us
from cohortflow.session import stage_table


def sink_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` (or, when partitioned, the partitions present in ``df``).

    A partition that gets no rows stays; ``replace_partition`` replaces a known one in any case.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    w.parquet(path)


def replace_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    """Replace the one partition ``column=value`` of the table at ``path``, also when ``df`` is empty."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")


def sink_report(df: DataFrame, path: str, order_by: Sequence[str | Column] = (), us_dates: bool = False) -> None:
    """Export a report as delimited text with a header row in each file.

    Without ``order_by`` the rows go to one file in no stated order.  With it, tasks write
    neighbouring ranges, and the files read one after the other by name are in that order,
    however large the report is.  ``us_dates`` writes dates as month/day/year.
    """
    df = df.orderBy(*order_by) if order_by else df.repartition(1)
    if us_dates:
        df = df.select(*(format_us(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DateType) else f.name
                         for f in df.schema.fields))
    df.write.mode("overwrite").option("header", True).csv(path)


def with_run_parameters(df: DataFrame, **params) -> DataFrame:
    """Keep the parameters a result was computed with as literal columns."""
    for k, v in params.items():
        df = df.withColumn(k, F.lit(v))
    return df


def existing_partitions(spark: SparkSession, path: str, column: str, finished: bool = False) -> list:
    """Values of ``column`` already committed under ``path`` (empty if the table is absent).

    ``finished`` leaves out partitions written on their own that were cut short.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(column + "=") and (
                not finished or fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))):
            out.append(name.split("=", 1)[1])
    return out


def merge_into_history(spark: SparkSession, run: DataFrame, path: str, key: Sequence[str],
                       partition: str) -> None:
    """Merge one run into a keyed history table partitioned by ``partition``.

    Rows of the run replace the history rows with the same key; new keys are
    inserted.  Only the partitions touched by the run are rewritten, and the
    rewrite is staged under a sibling folder first, so a stop never leaves a
    partition half written and a rerun leaves one row per key.  The run itself is computed once.
    """
    run = stage_table(run, "history-run")
    touched = [r[0] for r in run.select(partition).distinct().collect()]
    have = set(existing_partitions(spark, path, partition))
    old_parts = [str(v) for v in touched if str(v) in have]
    merged = run
    if old_parts:
        schema = run.schema
        old = (spark.read.schema(T.StructType(schema.fields)).parquet(path)
               .filter(F.col(partition).cast("string").isin(old_parts)))
        keep = old.join(run.select(*key), list(key), "left_anti")
        merged = run.unionByName(keep.select(*run.columns))
    staged = path.rstrip("/") + "__staging"
    merged.write.mode("overwrite").partitionBy(partition).parquet(staged)
    fresh = spark.read.parquet(staged)
    fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(partition).parquet(path)
