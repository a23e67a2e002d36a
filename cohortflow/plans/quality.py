"""Data-quality reports: duplicates, identity conflicts, impossible dates and lost rows.

Each report is a grouped aggregate with a HAVING-style filter, so it scales
with the tables; nothing is listed on the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.codes import TRANSFER_CODE, code
from cohortflow.functions.dates import to_date_value
from cohortflow.plans.status import patient_records
from cohortflow.sources.tables import KEY, SCHEMAS, Tables

TRACE_DATE = "2019-12-21"


def _target_nid(tb: Tables, nid: str | None) -> DataFrame:
    """One-row frame holding the traced nid: the given one, or the smallest nid of t_paciente."""
    if nid is not None:
        return tb.spark.createDataFrame([(nid.rstrip(" "),)], "nid string")
    return tb.t_paciente.agg(F.min("nid").alias("nid"))


class _TracedNid(Tables):
    """The same tables, each restricted to the rows of one traced nid (a one-row frame)."""

    def __init__(self, tb: Tables, target: DataFrame):
        super().__init__(tb.spark, tb.root)
        self._target = target

    def __getattr__(self, name: str) -> DataFrame:
        df = super().__getattr__(name)
        return df.join(self._target, "nid", "left_semi") if "nid" in df.columns else df


def patient_trace(tb: Tables, nid: str | None = None, as_of=TRACE_DATE) -> DataFrame:
    """Every patient row, pickup, consultation and the status outcome recorded for one nid.

    Status depends only on a record's own rows, so it is computed from tables
    already restricted to the traced nid instead of for every record.
    """
    from cohortflow.plans.treatment import tx_curr_status

    target = _target_nid(tb, nid)
    tb = _TracedNid(tb, target)
    cols = ["kind", *KEY, "event_date", "next_date", "code"]
    pats = tb.t_paciente.select(F.lit("patient").alias("kind"), *KEY,
                                F.col("datainiciotarv").alias("event_date"),
                                F.col("datasaidatarv").alias("next_date"), F.col("codestado").alias("code"))
    picks = tb.t_tarv.select(F.lit("pickup").alias("kind"), *KEY, F.col("datatarv").alias("event_date"),
                             F.col("dataproxima").alias("next_date"), F.col("codregime").alias("code"))
    cons = tb.t_seguimento.select(F.lit("consultation").alias("kind"), *KEY,
                                  F.col("dataseguimento").alias("event_date"),
                                  F.col("dataproximaconsulta").alias("next_date"),
                                  F.col("estadiooms").alias("code"))
    status = tx_curr_status(tb, as_of).select(
        F.lit("status").alias("kind"), *KEY, F.lit(to_date_value(as_of)).alias("event_date"),
        F.lit(None).cast("date").alias("next_date"), F.col("outcome").alias("code"))
    rows = pats.unionByName(picks).unionByName(cons).unionByName(status)
    return rows.join(target, "nid", "left_semi").select(*cols)


def duplicate_patient_rows(tb: Tables) -> DataFrame:
    """Every patient row whose nid occurs in two or more rows, with counts of rows and sources."""
    p = tb.t_paciente
    per = (p.groupBy("nid").agg(F.count(F.lit(1)).alias("occurrences"),
                                F.count_distinct("accessfilepath").alias("sources"))
           .filter(F.col("occurrences") >= 2))
    return p.join(per, "nid", "inner").select(*KEY, "hdd", "sexo", "datanasc", "datainiciotarv",
                                              "occurrences", "sources")


def silent_transfers(tb: Tables) -> DataFrame:
    """Same nid, birth date and sex at several facilities, with whether a transfer was coded."""
    p = (tb.t_paciente.withColumn("sex", code("sexo"))
         .filter(F.col("datanasc").isNotNull() & F.col("sex").isNotNull()))
    return (p.groupBy("nid", F.col("datanasc").alias("birth_date"), "sex")
            .agg(F.count_distinct("hdd").alias("facilities"),
                 F.max((code("codestado") == TRANSFER_CODE).cast("int")).alias("transfer_coded"))
            .filter(F.col("facilities") > 1)
            .withColumn("transfer_coded", F.coalesce("transfer_coded", F.lit(0))))


def identity_conflicts(tb: Tables) -> DataFrame:
    """nids recorded with more than one birth date, sex or initiation age."""
    agg = tb.t_paciente.groupBy("nid").agg(
        F.count_distinct("datanasc").alias("birth_date"),
        F.count_distinct(code("sexo")).alias("sex"),
        F.count_distinct("idade").alias("initiation_age"))
    stacked = agg.select("nid", F.explode(F.array(
        *[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("values"))
          for a in ("birth_date", "sex", "initiation_age")])).alias("a"))
    return (stacked.select("nid", "a.attribute", "a.values")
            .filter(F.col("values") > 1))


def probable_duplicates(tb: Tables) -> DataFrame:
    """Several nids sharing facility, ART start, birth date, sex and last pickup."""
    maxp = tb.t_tarv.groupBy(*KEY).agg(F.max("datatarv").alias("max_pickup"))
    k = (patient_records(tb).join(maxp, KEY, "left")
         .select("nid", "hdd", F.col("datainiciotarv").alias("art_start"),
                 F.col("datanasc").alias("birth_date"), code("sexo").alias("sex"), "max_pickup"))
    grp = ["hdd", "art_start", "birth_date", "sex", "max_pickup"]
    k = k.dropna(subset=grp)
    return (k.groupBy(*grp).agg(F.count_distinct("nid").alias("nids"))
            .filter(F.col("nids") > 1))


def date_anomalies(tb: Tables, as_of=TRACE_DATE) -> DataFrame:
    """Pickups and consultations with a next date before the visit; exits after the evaluation date."""
    e = F.lit(to_date_value(as_of))
    cols = ["kind", "nid", "accessfilepath", "event_date", "other_date"]
    p = tb.t_tarv.filter(F.col("dataproxima") < F.col("datatarv")).select(
        F.lit("pickup").alias("kind"), *KEY, F.col("datatarv").alias("event_date"),
        F.col("dataproxima").alias("other_date"))
    c = tb.t_seguimento.filter(F.col("dataproximaconsulta") < F.col("dataseguimento")).select(
        F.lit("consultation").alias("kind"), *KEY, F.col("dataseguimento").alias("event_date"),
        F.col("dataproximaconsulta").alias("other_date"))
    x = tb.t_paciente.filter(F.col("datasaidatarv") > e).select(
        F.lit("exit").alias("kind"), *KEY, F.col("datainiciotarv").alias("event_date"),
        F.col("datasaidatarv").alias("other_date"))
    return p.unionByName(c).unionByName(x).select(*cols)


def reconcile_counts(tb: Tables) -> DataFrame:
    """Pickup rows per stage (raw, distinct, matched to a patient) per source file and in total.

    Whole rows collapse to distinct rows with their copy count in one
    aggregation; a rollup adds the total row (accessfilepath NULL).
    """
    raw = tb.raw("t_tarv")
    names = SCHEMAS["t_tarv"].names
    distinct = raw.groupBy(*names).agg(F.count(F.lit(1)).alias("_copies"))
    keys = patient_records(tb).select(*KEY).withColumn("_m", F.lit(1))
    d = (distinct.withColumn("_nid", F.rtrim("nid"))
         .join(keys.withColumnRenamed("nid", "_nid"), ["_nid", "accessfilepath"], "left"))
    agg = d.rollup("accessfilepath").agg(
        F.sum("_copies").alias("raw"), F.count(F.lit(1)).alias("distinct"),
        F.coalesce(F.sum("_m"), F.lit(0)).cast("long").alias("matched"))
    return agg.select("accessfilepath", "raw", "distinct", "matched",
                      (F.col("raw") - F.col("distinct")).alias("lost_dedup"),
                      (F.col("distinct") - F.col("matched")).alias("lost_match"))


def nullify_stale_exit(tb: Tables) -> DataFrame:
    """Clear an exit date followed by a later pickup or consultation."""
    last_p = tb.t_tarv.groupBy(*KEY).agg(F.max("datatarv").alias("_p"))
    last_c = tb.t_seguimento.groupBy(*KEY).agg(F.max("dataseguimento").alias("_c"))
    j = patient_records(tb).join(last_p, KEY, "left").join(last_c, KEY, "left")
    x = F.col("datasaidatarv")
    stale = F.coalesce(x.isNotNull() & (F.greatest("_p", "_c") > x), F.lit(False))
    return j.select(*KEY, F.when(stale, F.lit(None)).otherwise(x).cast("date").alias("exit_date"),
                    F.col("codestado").alias("exit_code"), stale.cast("int").alias("stale"))


def pregnancy_proxy(tb: Tables) -> DataFrame:
    """1 when referred from antenatal care and aged 14 or more at entry, else NULL."""
    p = patient_records(tb)
    return p.select(*KEY, F.when((code("codproveniencia") == "PTV") & (F.col("idade") >= 14),
                                 F.lit(1)).alias("pregnant_proxy"))


def impute_next_pickup(tb: Tables, days: int = 30) -> DataFrame:
    """Optional repair: a pickup without a next date gets pickup date + 30 days."""
    t = tb.t_tarv
    missing = F.col("dataproxima").isNull()
    return t.select("idtarv", "accessfilepath", F.col("datatarv").alias("pickup_date"),
                    F.coalesce(F.col("dataproxima"), F.date_add(F.col("datatarv"), days)).alias("next_pickup"),
                    missing.cast("int").alias("imputed"))
