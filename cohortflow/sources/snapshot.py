"""Load one quarterly snapshot of the national database.

Each table is read with its declared schema after its file schema is checked
(column names and types must match exactly).  Rows without a patient number or
dated after the snapshot date are quarantined with a reason; every other row is
written unchanged apart from types (timestamps become dates), under a
``snapshot=`` partition that a rerun replaces whole.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.sources.sinks import replace_partition
from cohortflow.sources.tables import MAIN_DATE, SCHEMAS, read_table

SNAPSHOT_DATE = "2020-03-20"


class SchemaMismatch(ValueError):
    pass


def check_schema(spark: SparkSession, root: str, name: str) -> None:
    """Reject a file whose columns or types differ from the declared schema (footer read only)."""
    found = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").schema
    want = SCHEMAS[name]
    got = [(f.name.lower(), f.dataType) for f in found.fields]
    exp = [(f.name, f.dataType) for f in want.fields]
    if got != exp:
        raise SchemaMismatch(f"{name}: expected {exp}, found {got}")


def quarantine_reason(df: DataFrame, name: str, snapshot_date) -> Column:
    d = _dt.date.fromisoformat(snapshot_date) if isinstance(snapshot_date, str) else snapshot_date
    reason = F.lit(None).cast("string")
    if "nid" in df.columns:
        reason = F.when(F.col("nid").isNull() | (F.trim("nid") == ""), "missing nid")
    main = MAIN_DATE.get(name)
    if main:
        late = F.col(main).cast("date") > F.lit(d)
        reason = F.when(reason.isNotNull(), reason).when(late, "dated after snapshot")
    return reason


def tagged(spark: SparkSession, root: str, name: str, snapshot_date=SNAPSHOT_DATE) -> DataFrame:
    df = read_table(spark, root, name)
    return df.withColumn("_reason", quarantine_reason(df, name, snapshot_date))


def dated(df: DataFrame) -> DataFrame:
    """Timestamps become dates; every other value stays as it is."""
    return df.select(*(F.col(f.name).cast("date").alias(f.name) if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType))
                       else F.col(f.name) for f in df.schema.fields))


def snapshot_counts(spark: SparkSession, root: str, snapshot_date=SNAPSHOT_DATE) -> DataFrame:
    """Rows read, loaded and quarantined per table (no write); a changed schema is rejected."""
    parts = []
    for name in SCHEMAS:
        check_schema(spark, root, name)
        t = tagged(spark, root, name, snapshot_date)
        parts.append(t.agg(F.count(F.lit(1)).alias("rows_read"),
                           F.sum(F.col("_reason").isNull().cast("long")).alias("rows_loaded"),
                           F.sum(F.col("_reason").isNotNull().cast("long")).alias("rows_quarantined"))
                     .select(F.lit(name).alias("table_name"), "rows_read",
                             F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"),
                             F.coalesce("rows_quarantined", F.lit(0)).alias("rows_quarantined")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_snapshot(spark: SparkSession, root: str, out: str, snapshot_date=SNAPSHOT_DATE) -> DataFrame:
    """Validate, type and write every table of one snapshot; returns the per-table counts.

    Typed tables go to ``<out>/<table>/snapshot=<date>``, quarantined rows with
    table name and reason to ``<out>/_quarantine/snapshot=<date>``.
    """
    for name in SCHEMAS:
        check_schema(spark, root, name)
    snap = str(snapshot_date)
    q_frames = []
    for name in SCHEMAS:
        t = tagged(spark, root, name, snapshot_date)
        replace_partition(dated(t.filter(F.col("_reason").isNull()).drop("_reason")), f"{out.rstrip('/')}/{name}", "snapshot", snap)
        bad = t.filter(F.col("_reason").isNotNull())
        q_frames.append(bad.select(F.lit(name).alias("table_name"), F.col("_reason").alias("reason"),
                                   F.to_json(F.struct(*[c for c in bad.columns if c != "_reason"]))
                                   .alias("row")))
    q = q_frames[0]
    for f in q_frames[1:]:
        q = q.unionByName(f)
    replace_partition(q, f"{out.rstrip('/')}/_quarantine", "snapshot", snap)
    return snapshot_counts(spark, root, snapshot_date)


def scan_snapshot(spark: SparkSession, out: str, name: str, snapshot: str) -> DataFrame:
    """Read one loaded table of one snapshot (partition pruning on ``snapshot``)."""
    return spark.read.parquet(f"{out.rstrip('/')}/{name}").filter(F.col("snapshot") == snapshot)


