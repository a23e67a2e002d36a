"""Structured Streaming jobs over the pickup table.

Pickups arrive as files; about 1% of rows are entered late and stored after
newer ones.  A checkpoint folder lets a restart resume without losing or doubling
rows.  The overdue job keeps one row per patient record in Spark's state store; the
daily job keeps its pickups in a table and counts only the days that a batch touched.
The sink is an idempotent upsert: each
micro-batch overwrites its own ``batch_id`` partition of a change log, and the
current table is the newest change per key, kept from run to run.  Rerunning a batch after a stop
rewrites the same partition, so nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.codes import dispensing_class
from cohortflow.functions.dates import days_between, to_date_value
from cohortflow.sources.sinks import existing_partitions, replace_partition
from cohortflow.sources.tables import KEY, SCHEMAS, typed


#: Pickup files that keep arriving in a folder under names of their own.
ARRIVING = "t_tarv*.parquet"
#: A snapshot's pickup table alone, as a file or a folder; a stream takes a single file only by pattern.
SNAPSHOT = "t_tarv[.]parquet"


def pickup_stream(spark: SparkSession, folder: str, table: str = ARRIVING,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Typed stream of the pickup tables under ``folder`` that match ``table``.

    A table may be one file or a folder of part files.  ``files_per_trigger`` bounds a
    micro-batch; by default it takes all files that are there.
    """
    stream = spark.readStream.schema(SCHEMAS["t_tarv"])
    if files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return typed(stream.parquet(f"{folder.rstrip('/')}/{table}"))


def _upsert_sink(changes_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(changes_path))
    return write


def run_to_completion(agg: DataFrame, folder: str) -> None:
    """Process everything available now, with state and change log under ``folder``."""
    q = (agg.writeStream.outputMode("update")
         .option("checkpointLocation", f"{folder}/checkpoint")
         .foreachBatch(_upsert_sink(f"{folder}/changes"))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def current_rows(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """Newest change per key.

    The result is kept with the number of the last batch in it, so the next one reads only
    that and the changes since.
    """
    table, log = f"{folder}/current", f"{folder}/changes"
    last = max(map(int, existing_partitions(spark, log, "batch_id")), default=-1)
    known = max(map(int, existing_partitions(spark, table, "upto", finished=True)), default=-1)
    if last > known or last < 0:
        rows = spark.read.parquet(log).filter(F.col("batch_id") > known)
        if known >= 0:
            rows = rows.unionByName(spark.read.parquet(f"{table}/upto={known}").withColumn("batch_id", F.lit(known)))
        w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
        newest = rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "batch_id")
        replace_partition(newest, table, "upto", str(last))
        known = last
    return spark.read.parquet(f"{table}/upto={known}")


def latest_pickup_state(pickups: DataFrame, as_of) -> DataFrame:
    """Per K: the latest pickup on or before E (then latest next date); works on streams and batches."""
    e = F.lit(to_date_value(as_of))
    return pickups.groupBy(*KEY).agg(F.max(F.when(
        F.col("datatarv") <= e, F.struct("datatarv", "dataproxima"))).alias("_p"))


def overdue_view(state: DataFrame, as_of, grace: int = 28) -> DataFrame:
    e = F.lit(to_date_value(as_of))
    nxt = F.col("_p.dataproxima")
    return state.select(*KEY, F.col("_p.datatarv").alias("last_pickup"), nxt.alias("next_pickup"),
                        days_between(nxt, e).alias("days_overdue"),
                        (nxt < F.date_sub(e, grace)).alias("overdue"))


def overdue_pickups(spark: SparkSession, source: str, folder: str, as_of="2019-12-21",
                    table: str = ARRIVING) -> DataFrame:
    """Stream pickups from ``source`` and return, per K, the latest pickup and whether it is overdue."""
    run_to_completion(latest_pickup_state(pickup_stream(spark, source, table), as_of), folder)
    return overdue_view(current_rows(spark, folder, KEY), as_of)


DAILY_KEY = ["accessfilepath", "day", "class"]


def daily_counts(pickups: DataFrame) -> DataFrame:
    """Distinct pickups and patients per source, day and dispensing class.

    Each is counted by itself, so no pickup is held or shuffled with the columns of both.
    """
    def each(column: str, name: str) -> DataFrame:
        return pickups.groupBy(*DAILY_KEY).agg(F.count_distinct(column).alias(name))

    return (each("idtarv", "pickups").unionByName(each("nid", "patients"), allowMissingColumns=True)
            .groupBy(*DAILY_KEY).agg(F.max("pickups").alias("pickups"), F.max("patients").alias("patients")))


def _recount_days(folder: str):
    """Keep each batch's pickups on disk, then count the days it touched again.

    The stream holds no state of its own.  A batch that runs again rewrites its own
    partitions, and counts only use batches up to its own, so nothing doubles.
    """
    record = _upsert_sink(f"{folder}/changes")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("accessfilepath", F.col("datatarv").alias("day"), dispensing_class(F.col("dias")).alias("class"),
                            "idtarv", "nid", F.date_format("datatarv", "yyyy-MM").alias("month"), F.lit(batch_id).alias("batch_id"))
        log = f"{folder}/pickups"
        (rows.dropna(subset=["accessfilepath", "day"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month", "batch_id").parquet(log))
        kept = batch.sparkSession.read.schema(rows.schema).parquet(log)
        pickups = kept.filter(F.col("batch_id") == batch_id)
        if batch_id > 0:  # the first batch has none before it
            days = ["month", "accessfilepath", "day"]
            earlier = kept.filter(F.col("batch_id") < batch_id)
            pickups = pickups.unionByName(earlier.join(pickups.select(*days).distinct(), days, "left_semi").select(*pickups.columns))
        record(daily_counts(pickups), batch_id)
    return write


def daily_dispensing(spark: SparkSession, source: str, folder: str,
                     table: str = ARRIVING) -> DataFrame:
    """Stream pickups into daily counts per source file and class; late rows update their own day."""
    (pickup_stream(spark, source, table).writeStream.option("checkpointLocation", f"{folder}/checkpoint")
     .foreachBatch(_recount_days(folder)).trigger(availableNow=True).start().awaitTermination())
    return current_rows(spark, folder, DAILY_KEY)
