"""Relational building blocks: checked merges, reconciliation and stacking.

The merge check is lazy: a duplicated key raises from inside the job through
``raise_error`` instead of a separate counting job on the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assert_unique(df: DataFrame, key: str, side: str) -> DataFrame:
    """Same rows; the job fails when ``key`` occurs twice (checked inside the plan)."""
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    # NULL keys form one partition, so two NULL keys on one side also fail.
    msg = F.concat(F.lit(f"duplicate {key} on the {side} side: "), F.coalesce(F.col(key), F.lit("NULL")))
    return df.withColumn(key, F.when(n > 1, F.raise_error(msg).cast("string")).otherwise(F.col(key)))


def merge_one_to_one(left: DataFrame, right: DataFrame, key: str,
                     labels: tuple[str, str, str] = ("left_only", "right_only", "both"),
                     origin: str = "origin") -> DataFrame:
    """Full merge on a key unique on both sides, marking each row's origin."""
    lt = assert_unique(left, key, "left").withColumn("_l", F.lit(True)).withColumnRenamed(key, "_lk")
    rt = assert_unique(right, key, "right").withColumn("_r", F.lit(True)).withColumnRenamed(key, "_rk")
    j = lt.join(rt, F.col("_lk").eqNullSafe(F.col("_rk")), "full")
    mark = (F.when(F.col("_l") & F.col("_r"), labels[2])
            .when(F.col("_l"), labels[0]).otherwise(labels[1]))
    j = j.withColumn(key, F.coalesce("_lk", "_rk")).withColumn(origin, mark)
    rest = [c for c in j.columns if c not in (key, origin, "_l", "_r", "_lk", "_rk")]
    return j.select(key, *rest, origin)


def merge_keep_greater(old: DataFrame, new: DataFrame, key: str, value: str) -> DataFrame:
    """Full merge of two runs: keep new keys and, on a match, the greater value (NULL ignored)."""
    o = old.select(key, F.col(value).alias(f"old_{value}"))
    n = new.select(key, F.col(value).alias(f"new_{value}"))
    j = merge_one_to_one(o, n, key, ("old", "new", "both"))
    return j.select(key, f"old_{value}", f"new_{value}",
                    F.greatest(f"old_{value}", f"new_{value}").alias(value), "origin")


def append_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames whose columns differ by name; missing columns are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
