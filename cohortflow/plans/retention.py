"""ART retention cohorts: was a patient still in care N months after starting.

For each patient record the outcome date O is derived from its own recorded
ART start S.  The latest pickup and consultation on or before that patient's
own O are found with an equi-join on K plus a date residual and a partial
``max`` per K, so no event history is gathered per patient.  Status:

* ``Not Evaluated`` when O is after the run date;
* ``Retained`` when the contact test holds and no exit stands at O
  (X is NULL, earlier than a later contact, or after O);
* ``Not Retained`` otherwise, split into Transferred Out, Dead (exit before O)
  and LTFU.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.codes import DEATH_CODES, TRANSFER_CODE, code, sex
from cohortflow.functions.dates import fiscal_year, to_date_value
from cohortflow.operators.events import date_order_key, latest_on_or_before, line_up
from cohortflow.plans import status as st
from cohortflow.plans.facilities import facility_geography
from cohortflow.sources.tables import KEY, Tables

RUN_DATE = "2020-02-10"
COHORT_START = "2012-01-01"


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def retained_status(contact: Column, run_date) -> Column:
    P, C, X, O = (F.col(c) for c in ("P", "C", "X", "O"))
    no_exit = X.isNull() | (X < P) | (X < C) | (X > O)
    return (F.when(O > F.lit(to_date_value(run_date)), "Not Evaluated")
            .when(_true(contact & no_exit), "Retained")
            .otherwise("Not Retained"))


def retention_outcome(status: Column) -> Column:
    X, O = F.col("X"), F.col("O")
    cd = code("code")
    return (F.when(status != "Not Retained", status)
            .when(_true((X < O) & (cd == TRANSFER_CODE)), "Transferred Out")
            .when(_true((X < O) & cd.isin(*DEATH_CODES)), "Dead")
            .otherwise("LTFU"))


def _contact_12m() -> Column:
    P, NP, C, O = (F.col(c) for c in ("P", "NP", "C", "O"))
    return (F.date_sub(O, 90) < P) | ((F.date_sub(O, 60) < NP) & (NP <= O)) | (F.date_sub(O, 90) < C)


def _contact_1m() -> Column:
    return (F.col("P") > F.col("S")) | (F.col("C") > F.col("S"))


def _contact_3m(window_days: int = 61) -> Column:
    lo = F.date_sub(F.col("O"), window_days)
    return (F.col("P") >= lo) | (F.col("C") >= lo)


def retention_cohort(tb: Tables, outcome_date: Callable[[Column], Column],
                     contact: Column, run_date=RUN_DATE,
                     cohort_start=COHORT_START) -> DataFrame:
    """Generic retention cohort: starts since ``cohort_start`` with a pickup on or after S by O."""
    pats = (st.patient_records(tb)
            .filter(F.col("datainiciotarv") >= F.lit(to_date_value(cohort_start)))
            .select(*KEY, "hdd", "sexo", F.col("datainiciotarv").alias("S"),
                    F.col("datasaidatarv").alias("X"), F.col("codestado").alias("code"))
            .withColumn("O", outcome_date(F.col("S"))))
    # a latest pickup before the cohort's first start can't follow any start
    recent = tb.t_tarv.filter(F.col("datatarv") >= F.lit(to_date_value(cohort_start)))
    picks = latest_on_or_before(recent.select(*KEY, F.col("datatarv").alias("P"), F.col("dataproxima").alias("NP")),
                                pats, KEY, "P", "O", "NP")
    cons = latest_on_or_before(tb.t_seguimento.select(*KEY, F.col("dataseguimento").alias("C"),
                                                      F.col("dataproximaconsulta").alias("NC")),
                               pats, KEY, "C", "O", "NC")
    df = (pats.join(picks, KEY, "inner").join(cons, KEY, "left")
          .filter(F.col("P") >= F.col("S")))
    df = df.withColumn("retained_status", retained_status(contact, run_date))
    return df.select(
        *KEY, "hdd", sex("sexo").alias("sex"), F.col("S").alias("art_start"),
        F.year("S").alias("cohort_year"), fiscal_year(F.col("S")).alias("fiscal_year"),
        F.col("O").alias("outcome_date"), F.col("X").alias("exit_date"),
        F.col("code").alias("exit_code"), F.col("P").alias("last_pickup"),
        F.col("NP").alias("next_pickup"), F.col("C").alias("last_consultation"),
        F.col("NC").alias("next_consultation"), "retained_status",
        retention_outcome(F.col("retained_status")).alias("outcome"))


def retention_12m(tb: Tables, months: int = 12, run_date=RUN_DATE) -> DataFrame:
    """N-month retention (default 12): contact within 90 days before O or a pickup due in the last 60."""
    return retention_cohort(tb, lambda s: F.add_months(s, months), _contact_12m(), run_date)


def retention_1m(tb: Tables, days: int = 33, run_date=RUN_DATE) -> DataFrame:
    """One-month retention: any pickup or consultation after the start, by S + 33 days."""
    return retention_cohort(tb, lambda s: F.date_add(s, days), _contact_1m(), run_date)


def retention_3m(tb: Tables, days: int = 120, window_days: int = 61,
                 run_date=RUN_DATE) -> DataFrame:
    """Three-month retention: seen on or after O - 61 days, O = S + 120 days."""
    return retention_cohort(tb, lambda s: F.date_add(s, days), _contact_3m(window_days), run_date)


def retention_bulletin(tb: Tables, months=(6, 12, 18), cohort_year: int = 2017,
                       first_pickup_by="2018-12-31", run_date=RUN_DATE) -> DataFrame:
    """Bulletin retention at several horizons for one start year, crediting future appointments.

    At 6 months the latest pickup by date is used; at longer horizons the pickup
    with the latest next date, which credits a long supply given before O.
    Each event table is read once: its rows are joined to the cohort's one row
    per record and reduced by one aggregate holding a conditional maximum per
    horizon, so no event row is repeated per horizon.
    """
    ms = [int(m) for m in months]
    last_outcome = F.add_months(F.lit(_dt.date(cohort_year, 12, 31)), max(ms))
    last_pickup = F.greatest(last_outcome, F.lit(to_date_value(first_pickup_by)))
    pats = (st.patient_records(tb)
            .filter(F.year("datainiciotarv") == cohort_year)
            .select(*KEY, F.col("datainiciotarv").alias("S"), F.col("datasaidatarv").alias("X"),
                    F.col("codestado").alias("code")))
    S = F.col("S")
    starts = pats.select(*KEY, "S")
    t = (tb.t_tarv.filter(F.col("datatarv") <= last_pickup).select(*KEY, F.col("datatarv").alias("P"), F.col("dataproxima").alias("NP"))
         .join(starts, KEY, "inner"))

    def pick_order(m: int) -> Column:
        return F.struct("P", "NP") if m == 6 else F.struct(F.col("NP").alias("NP"), F.col("P").alias("P"))

    picks = t.groupBy(*KEY, "S").agg(
        F.min(F.when(F.col("P") <= F.lit(to_date_value(first_pickup_by)), F.col("P"))).alias("_first"),
        *[F.max(F.when(F.col("P") <= F.add_months(S, m), pick_order(m))).alias(f"_p{m}") for m in ms])
    c = (tb.t_seguimento.filter(F.col("dataseguimento") <= last_outcome)
         .select(*KEY, F.col("dataseguimento").alias("C"), F.col("dataproximaconsulta").alias("NC"))
         .join(starts, KEY, "inner").withColumn("_ord", date_order_key("C", "NC")))
    cons_aggs = []
    for m in ms:
        by_o = F.when(F.col("C") <= F.add_months(S, m), F.col("_ord"))
        cons_aggs += [F.max_by("C", by_o).alias(f"_c{m}"), F.max_by("NC", by_o).alias(f"_nc{m}")]
    cons = c.groupBy(*KEY, "S").agg(*cons_aggs)
    cohort = (pats.join(picks.drop("S"), KEY, "inner")
              .filter(F.col("_first") <= F.add_months(S, 6))
              .join(cons.drop("S"), KEY, "left"))
    horizons = F.explode(F.array(*[
        F.struct(F.lit(m).alias("months"), F.add_months(S, m).alias("O"),
                 F.col(f"_p{m}.P").alias("P"), F.col(f"_p{m}.NP").alias("NP"),
                 F.col(f"_c{m}").alias("C"), F.col(f"_nc{m}").alias("NC")) for m in ms]))
    df = cohort.select(*KEY, "S", "X", "code", horizons.alias("_h")).select(*KEY, "S", "X", "code", "_h.*")
    O = F.col("O")
    lo3, lo2 = F.add_months(O, -3), F.add_months(O, -2)
    contact = ((F.col("P") > lo3) | (F.col("C") > lo3) | (F.col("NC") > lo3) | (F.col("NP") > lo2))
    df = df.withColumn("retained_status", retained_status(contact, run_date))
    return df.select(
        *KEY, F.col("months").cast("int").alias("months"), F.col("S").alias("art_start"),
        F.col("O").alias("outcome_date"), F.col("P").alias("last_pickup"),
        F.col("NP").alias("next_pickup"), F.col("C").alias("last_consultation"),
        F.col("NC").alias("next_consultation"), "retained_status",
        retention_outcome(F.col("retained_status")).alias("outcome"))


def retention_with_labs(tb: Tables, cohort: DataFrame | None = None) -> DataFrame:
    """12-month cohort plus the last viral load by O and the first CD4 of any kind.

    Lab rows match on nid alone, across source files.  One pass over the lab table leaves a
    row per number and day; these and the cohort's records are lined up by date, and the last
    viral load is carried forward to each record.
    """
    from cohortflow.plans.labs import is_exam, lab_rows

    coh = cohort if cohort is not None else retention_12m(tb)
    is_vl, is_cd4 = is_exam("CARGA VIRAL"), is_exam("CD4")
    result = F.struct(F.col("dataresultado").alias("d"), F.col("resultado").alias("r"))
    days = (lab_rows(tb).filter(is_vl | is_cd4).groupBy("nid", "dataresultado")
            .agg(F.max(F.when(is_vl & F.col("dataresultado").isNotNull(), result)).alias("vl"), F.min(F.when(is_cd4, result)).alias("cd4")))
    lined, so_far = line_up(days, coh.select(*KEY, "outcome", "outcome_date"), ["nid"], "dataresultado", "outcome_date")
    found = (lined.withColumn("_v", F.last("_event.vl", ignorenulls=True).over(so_far))
             .withColumn("_c", F.min("_event.cd4").over(Window.partitionBy("nid"))).filter(F.col("_moment").isNotNull()))
    return found.select("nid", "_moment.accessfilepath", "_moment.outcome", F.col("_v.r").alias("vl_result"),
                        F.col("_v.d").alias("vl_date"), F.col("_c.r").alias("cd4_result"), F.col("_c.d").alias("cd4_date"))


def retention_base_extract(tb: Tables) -> DataFrame:
    """Facility, independent maxima of the four visit dates and support-group start per record."""
    pats = st.patient_records(tb).select(*KEY, "hdd", F.col("datainiciotarv").alias("art_start"))
    picks = tb.t_tarv.groupBy(*KEY).agg(F.max("datatarv").alias("max_pickup"),
                                        F.max("dataproxima").alias("max_next_pickup"))
    cons = tb.t_seguimento.groupBy(*KEY).agg(
        F.max("dataseguimento").alias("max_consultation"),
        F.max("dataproximaconsulta").alias("max_next_consultation"))
    grp = tb.t_gaac_actividades.groupBy(*KEY).agg(F.min("datainscricao").alias("group_start"))
    geo = facility_geography(tb, strict=False)
    return (pats.join(geo, ["hdd", "accessfilepath"], "left")
            .join(picks, KEY, "left").join(cons, KEY, "left").join(grp, KEY, "left")
            .select(*KEY, "hdd", "province", "district", "facility", "art_start", "max_pickup",
                    "max_next_pickup", "max_consultation", "max_next_consultation", "group_start"))


def retention_by_facility_year(tb: Tables, cohort: DataFrame | None = None) -> DataFrame:
    """Retention rates per facility and fiscal year of ART start, from the 12-month cohort."""
    coh = cohort if cohort is not None else retention_12m(tb)

    def rows(cond: Column, name: str) -> Column:
        return F.sum(cond.cast("long")).alias(name)

    agg = coh.groupBy("hdd", "fiscal_year").agg(
        rows(F.col("retained_status") != "Not Evaluated", "evaluated"),
        rows(F.col("retained_status") == "Retained", "retained"),
        rows(F.col("outcome") == "LTFU", "ltfu"),
        rows(F.col("outcome") == "Dead", "dead"),
        rows(F.col("outcome") == "Transferred Out", "transferred_out"))
    return agg.withColumn("retention_rate",
                          F.when(F.col("evaluated") > 0,
                                 F.col("retained") / F.col("evaluated")))

