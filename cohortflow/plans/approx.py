"""Approximate aggregates for fast national dashboards.

Both use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), which aggregate partially on the map side, so a hot
province or facility never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.codes import folded
from cohortflow.functions.dates import days_between, to_date_value
from cohortflow.operators.events import latest_per_key
from cohortflow.plans.facilities import facility_attribute
from cohortflow.plans.status import patient_records
from cohortflow.sources.tables import KEY, Tables


def approx_distinct_patients_by_province(tb: Tables, year: int = 2019,
                                         rsd: float = 0.01) -> DataFrame:
    """Approximate distinct nids with a pickup in the year, per folded province."""
    lo, hi = to_date_value(f"{year}-01-01"), to_date_value(f"{year}-12-31")
    ks = tb.t_tarv.filter(F.col("datatarv").between(lo, hi)).select(*KEY).distinct()
    prov = facility_attribute(tb, "provincia", "province", folded, strict=True)
    j = (ks.join(patient_records(tb).select(*KEY, "hdd"), KEY, "inner")
         .join(prov, ["hdd", "accessfilepath"], "left"))
    return j.groupBy("province").agg(
        F.approx_count_distinct("nid", rsd).cast("double").alias("patients_estimate"))


def pickup_delays(tb: Tables, year: int = 2019) -> DataFrame:
    """Per pickup dated in the year: days after the next date set at the record's previous pickup.

    Only the year's pickups plus each record's latest earlier pickup enter the
    window, so old history is reduced by a partial aggregate first.
    """
    lo, hi = to_date_value(f"{year}-01-01"), to_date_value(f"{year}-12-31")
    t = tb.t_tarv.select(*KEY, "idtarv", "datatarv", "dataproxima").distinct()
    inside = t.filter(F.col("datatarv").between(lo, hi))
    before = latest_per_key(t.filter(F.col("datatarv") < F.lit(lo)), KEY,
                            ["datatarv", "dataproxima", "idtarv"])
    rows = inside.unionByName(before.select(*KEY, "idtarv", "datatarv", "dataproxima"))
    w = Window.partitionBy(*KEY).orderBy("datatarv", F.col("dataproxima").asc_nulls_first(), "idtarv")
    prev = F.lag("dataproxima").over(w)
    return (rows.withColumn("delay", days_between(prev, F.col("datatarv")))
            .filter(F.col("datatarv") >= F.lit(lo)).filter(F.col("delay").isNotNull()))


def approx_pickup_delay_quantiles(tb: Tables, year: int = 2019, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile of pickup lateness per facility."""
    d = pickup_delays(tb, year).join(patient_records(tb).select(*KEY, "hdd"), KEY, "inner")
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy("hdd").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("hdd", "n", *[F.col("_q")[i].cast("int").alias(n)
                                  for i, n in enumerate(("p50", "p90", "p99"))]))
