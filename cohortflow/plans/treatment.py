"""Current-on-treatment analyses: who is active at an evaluation date, and why not.

Three definitions are in use by the programme and all are kept:

* ``tx_curr_status`` - the latest: 28 days' grace on scheduled dates and the
  revised ART start.
* ``tx_curr_scheduled_30`` - scheduled dates with 30 days' grace, both next
  dates required.
* ``tx_curr_activity_30d`` - the oldest: a pickup or visit in the last 30 days
  or a pending pickup.

All comparisons with NULL are false, and a record with no pickup by E sees E as
unknown in the first rule steps, exactly as the indicator definitions require.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.codes import age_band_months, sex
from cohortflow.functions.dates import days_between, months_between_boundaries, to_date_value
from cohortflow.operators.events import top_k_per_key
from cohortflow.plans import status as st
from cohortflow.plans.facilities import province_folded
from cohortflow.sources.tables import KEY, Tables

COHORT_START = "2012-01-01"


def record_count() -> Column:
    """Number of records: status has one row for each, so nothing needs a distinct count."""
    return F.expr("count(nid, accessfilepath)")


def _tx_curr(inputs: DataFrame, grace: int, step_no_dates: bool = True, strict_exit: bool = False) -> DataFrame:
    active = st.active_scheduled(grace, start="S2", exit_rule="any", strict_exit=strict_exit)
    return (inputs.withColumn("_active", active)
            .withColumn("status", st.status_label(F.col("_active")))
            .withColumn("outcome", st.outcome_scheduled(F.col("_active"), grace,
                                                        step_no_dates=step_no_dates)))


def _tx_curr_columns(df: DataFrame) -> DataFrame:
    return df.select(*KEY, "hdd", F.col("S2").alias("art_start"),
                     F.col("P").alias("last_pickup"), F.col("NP").alias("next_pickup"),
                     F.col("C").alias("last_consultation"), F.col("NC").alias("next_consultation"),
                     F.col("X").alias("exit_date"), F.col("code").alias("exit_code"),
                     "status", "outcome")


def tx_curr_status(tb: Tables, as_of="2019-12-21", grace: int = 28, strict_exit: bool = False) -> DataFrame:
    """Status and outcome of every patient record at ``as_of`` (28 days' grace, revised start).

    With ``strict_exit``, an appointment made before a death or transfer doesn't keep the
    record active.
    """
    return _tx_curr_columns(_tx_curr(st.status_inputs(tb, as_of), grace, strict_exit=strict_exit))


def tx_curr_inputs_at_dates(tb: Tables, dates: Sequence, grace: int = 28) -> DataFrame:
    """Status and outcome on several dates, beside the inputs that they follow from."""
    return _tx_curr(st.status_inputs_at_dates(tb, dates), grace)


def tx_curr_status_at_dates(tb: Tables, dates: Sequence, grace: int = 28) -> DataFrame:
    """``tx_curr_status`` on several dates in one pass, with ``eval_date``."""
    df = tx_curr_inputs_at_dates(tb, dates, grace)
    return df.select(*KEY, "eval_date", "hdd", F.col("S2").alias("art_start"),
                     F.col("P").alias("last_pickup"), F.col("NP").alias("next_pickup"),
                     F.col("C").alias("last_consultation"), F.col("NC").alias("next_consultation"),
                     F.col("X").alias("exit_date"), F.col("code").alias("exit_code"),
                     "status", "outcome")


def _scheduled_30(inputs: DataFrame, grace: int = 30) -> DataFrame:
    active = st.active_scheduled(grace, start="S", need_both_next=True, exit_rule="both")
    return (inputs.withColumn("_active", active)
            .withColumn("status", st.status_label(F.col("_active")))
            .withColumn("outcome", st.outcome_scheduled(
                F.col("_active"), grace, step_later_contact=False, step_no_dates=False,
                strict_first_step=False)))


def _sched_cols() -> list:
    return [*KEY, F.col("P").alias("last_pickup"), F.col("NP").alias("next_pickup"),
            F.col("C").alias("last_consultation"), F.col("NC").alias("next_consultation"),
            "status", "outcome"]


def tx_curr_scheduled_30(tb: Tables, as_of="2019-06-21", grace: int = 30) -> DataFrame:
    """Intermediate definition: scheduled dates with 30 days' grace, both next dates required."""
    return _scheduled_30(st.status_inputs(tb, as_of), grace).select(*_sched_cols())


# The 21st of each month from June 2018 to June 2019.
SERIES_DATES = [f"{y}-{m:02d}-21" for y, m in
                [(2018, m) for m in range(6, 13)] + [(2019, m) for m in range(1, 7)]]


def tx_curr_monthly_series(tb: Tables, dates: Sequence = tuple(SERIES_DATES),
                           grace: int = 30) -> DataFrame:
    """Scheduled-30 status of every record on each date; one scan per event table."""
    df = _scheduled_30(st.status_inputs_at_dates(tb, list(dates)), grace)
    return df.select(*KEY, "eval_date", *_sched_cols()[2:])


def tx_curr_activity_30d(tb: Tables, as_of="2019-12-21", window_days: int = 30) -> DataFrame:
    """Oldest definition, for starts since 2012 with a pickup by the date."""
    inp = st.status_inputs(tb, as_of).filter(
        (F.col("S") >= F.lit(to_date_value(COHORT_START))) & F.col("P").isNotNull())
    active = st.active_recent_activity(window_days)
    exit_before = F.col("X") < F.col("eval_date")
    return (inp.withColumn("_active", active)
            .select(*KEY, F.col("P").alias("last_pickup"), F.col("NP").alias("next_pickup"),
                    F.col("C").alias("last_consultation"), F.col("X").alias("exit_date"),
                    st.status_label(F.col("_active")).alias("status"),
                    st.outcome_retention_style(F.col("_active"), exit_before).alias("outcome")))


def visit_day_offsets(tb: Tables, as_of="2019-12-21") -> DataFrame:
    """Signed days from E to the later actual visit and to the later scheduled date."""
    inp = st.status_inputs(tb, as_of)
    E = F.col("eval_date")
    has_c = F.col("C").isNotNull()
    return inp.select(
        *KEY,
        F.when(has_c, days_between(E, F.greatest("P", "C"))).alias("visit_offset"),
        F.when(has_c, days_between(E, F.greatest("NP", "NC"))).alias("appointment_offset"))


def revised_art_start(tb: Tables, as_of="2019-12-21") -> DataFrame:
    """Earlier of the recorded start and the first pickup up to the date."""
    inp = st.status_inputs(tb, as_of)
    return inp.select(*KEY, F.col("S").alias("recorded"), "first_pickup",
                      F.col("S2").alias("revised"))


def patient_timeline(tb: Tables, as_of="2019-12-21") -> DataFrame:
    """First, last and second-last pickup, last two consultations, revised start.

    Exact copies count once; the two latest events come from a rank filter that
    Spark limits per key on the map side, so no patient's history is gathered.
    """
    e = to_date_value(as_of)
    t = tb.t_tarv.filter(F.col("datatarv") <= F.lit(e))
    top_p = top_k_per_key(
        t, KEY, [F.col("datatarv").desc(), F.col("dataproxima").desc_nulls_last(),
                 F.col("idtarv").desc_nulls_last()], 2, distinct_ties=True)
    picks = top_p.groupBy(*KEY).agg(
        F.max(F.when(F.col("rank") == 1, F.struct("datatarv", "dataproxima", "dias"))).alias("_1"),
        F.max(F.when(F.col("rank") == 2, F.struct("datatarv", "dataproxima"))).alias("_2"))
    first = t.groupBy(*KEY).agg(F.min("datatarv").alias("first_pickup"))
    s = tb.t_seguimento.filter(F.col("dataseguimento") <= F.lit(e))
    top_c = top_k_per_key(
        s, KEY, [F.col("dataseguimento").desc(), F.col("dataproximaconsulta").desc_nulls_last(),
                 F.col("estadiooms").desc_nulls_last(), F.col("gravidez").desc_nulls_last()],
        2, distinct_ties=True)
    cons = top_c.groupBy(*KEY).agg(
        F.max(F.when(F.col("rank") == 1, F.struct("dataseguimento", "dataproximaconsulta"))).alias("_c1"),
        F.max(F.when(F.col("rank") == 2, F.struct("dataseguimento", "dataproximaconsulta"))).alias("_c2"))
    pats = st.patient_records(tb).select(*KEY, "datainiciotarv")
    out = (pats.join(first, KEY, "left").join(picks, KEY, "left").join(cons, KEY, "left"))
    return out.select(
        *KEY, F.least("datainiciotarv", "first_pickup").alias("art_start"), "first_pickup",
        F.col("_1.datatarv").alias("last_pickup"), F.col("_1.dataproxima").alias("last_next_pickup"),
        F.col("_1.dias").alias("days_supplied"),
        F.col("_2.datatarv").alias("second_last_pickup"),
        F.col("_2.dataproxima").alias("second_last_next_pickup"),
        F.col("_c1.dataseguimento").alias("last_consultation"),
        F.col("_c1.dataproximaconsulta").alias("last_next_consultation"),
        F.col("_c2.dataseguimento").alias("second_last_consultation"),
        F.col("_c2.dataproximaconsulta").alias("second_last_next_consultation"))


def tx_curr_by_province(tb: Tables, as_of="2019-12-21") -> DataFrame:
    """Patient records per (province, outcome) at E; provinces folded across spellings."""
    s = tx_curr_status(tb, as_of)
    prov = province_folded(tb)
    return (s.join(prov, ["hdd", "accessfilepath"], "left")
            .groupBy("province", "outcome")
            .agg(record_count().alias("patients")))


def tx_curr_by_facility(tb: Tables, as_of="2019-12-21") -> DataFrame:
    """Patient records per (facility code, outcome) at E, for facility-level indicator reports."""
    return (tx_curr_status(tb, as_of).groupBy("hdd", "outcome")
            .agg(record_count().alias("patients")))


def aging_snapshot(tb: Tables, as_of="2019-12-21", grace: int = 28) -> DataFrame:
    """Quarterly status with a months-based age band, starts since 2012."""
    return _aging(st.status_inputs(tb, as_of), grace).drop("eval_date", "P")


def _aging(inputs: DataFrame, grace: int) -> DataFrame:
    inp = inputs.filter(F.col("S") >= F.lit(to_date_value(COHORT_START)))
    df = _tx_curr(inp, grace, step_no_dates=False)
    return df.select(*KEY, "hdd", sex("sexo").alias("sex"),
                     age_band_months(F.col("datanasc"), F.col("eval_date")).alias("age_band"),
                     F.col("S2").alias("art_start"), "status", "outcome", "eval_date", "P")


def aging_snapshot_at_dates(tb: Tables, dates: Sequence, grace: int = 28) -> DataFrame:
    """``aging_snapshot`` on several dates in one pass, with ``eval_date`` and last pickup ``P``."""
    return _aging(st.status_inputs_at_dates(tb, list(dates)), grace)


def status_tallies(tb: Tables, as_of="2019-12-21") -> DataFrame:
    """Counts by outcome, sex and age band: distinct records and distinct patient numbers."""
    a = aging_snapshot(tb, as_of)
    return (a.groupBy("outcome", "sex", "age_band")
            .agg(record_count().alias("patients"),
                 F.count_distinct("nid").alias("distinct_nid")))


def aging_flows(tb: Tables, t1="2019-09-21", t2="2019-12-21") -> DataFrame:
    """Why the active count changed between two quarters, by sex and age band.

    Each quarter is reduced to one row per nid (an Active row first, then the
    latest last pickup, then the least source file), the two are full-joined on
    nid and every patient is exploded into the flow labels it contributes.
    """
    d1, d2 = to_date_value(t1), to_date_value(t2)
    best = _one_per_nid(aging_snapshot_at_dates(tb, [d1, d2]))
    q1 = best.filter(F.col("eval_date") == F.lit(d1)).select(
        "nid", *[F.col(c).alias(c + "_1") for c in ("sex", "age_band", "status", "outcome")])
    q2 = best.filter(F.col("eval_date") == F.lit(d2)).select(
        "nid", *[F.col(c).alias(c + "_2") for c in ("sex", "age_band", "status", "outcome",
                                                    "art_start")])
    j = q1.join(q2, "nid", "full")
    a1 = F.col("status_1") == "Active"
    a2 = F.col("status_2") == "Active"
    both = F.coalesce(a1 & a2, F.lit(False))
    only1 = F.coalesce(a1, F.lit(False)) & ~F.coalesce(a2, F.lit(False))
    only2 = F.coalesce(a2, F.lit(False)) & ~F.coalesce(a1, F.lit(False))
    same_band = F.col("age_band_1").eqNullSafe(F.col("age_band_2"))
    o1 = F.col("outcome_2")
    lost_flow = (F.when(o1 == "Dead", "died")
                 .when(o1.isin("LTFU", "Abandon", "ART Suspend"), "lost")
                 .when(o1 == "Transferred Out", "transferred")
                 .otherwise("other"))
    t1_side = F.struct(F.col("sex_1").alias("sex"), F.col("age_band_1").alias("age_band"))
    t2_side = F.struct(F.col("sex_2").alias("sex"), F.col("age_band_2").alias("age_band"))

    def entry(side, flow):
        return F.struct(side["sex"].alias("sex"), side["age_band"].alias("age_band"),
                        (flow if not isinstance(flow, str) else F.lit(flow)).alias("flow"))

    flows = (F.when(both & same_band, F.array(entry(t1_side, "stayed")))
             .when(both, F.array(entry(t1_side, "aged_out"), entry(t2_side, "aged_in")))
             .when(only1, F.array(entry(t1_side, lost_flow)))
             .when(only2, F.array(entry(t2_side, F.when(F.col("art_start_2") > F.lit(d1), "new")
                                                  .otherwise("returned"))))
             .otherwise(F.array()))
    return (j.select(F.explode(flows).alias("f"))
            .groupBy(F.col("f.sex").alias("sex"), F.col("f.age_band").alias("age_band"),
                     F.col("f.flow").alias("flow"))
            .agg(F.count(F.lit(1)).alias("nids")))


def _one_per_nid(ranked: DataFrame) -> DataFrame:
    """One row per (nid, eval_date): Active first, then latest P, then the least source file."""
    from pyspark.sql import Window
    w = Window.partitionBy("nid", "eval_date").orderBy(
        (F.col("status") == "Active").desc(), F.col("P").desc_nulls_last(),
        F.col("accessfilepath").asc())
    return (ranked.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .drop("_r"))


def _active_label(a):
    return F.when(a, "Active").when(~a, "Not Active")


def month_pair_dropouts(tb: Tables, e1="2019-09-21", e2="2019-12-21") -> DataFrame:
    """Pair statuses of two evaluation dates per (nid, hdd) to find drop-outs."""
    d1, d2 = to_date_value(e1), to_date_value(e2)
    s = tx_curr_status_at_dates(tb, [d1, d2])
    per = (s.groupBy("nid", "hdd")
           .agg(F.max(F.when(F.col("eval_date") == F.lit(d1),
                             F.col("status") == "Active")).alias("_a1"),
                F.max(F.when(F.col("eval_date") == F.lit(d2),
                             F.col("status") == "Active")).alias("_a2"),
                F.min(F.when(F.col("eval_date") == F.lit(d1), F.col("art_start"))).alias("_s1"),
                F.min(F.when(F.col("eval_date") == F.lit(d2), F.col("art_start"))).alias("_s2")))
    a1 = F.coalesce(F.col("_a1"), F.lit(False))
    a2 = F.coalesce(F.col("_a2"), F.lit(False))
    s1, s2 = F.col("_s1"), F.col("_s2")
    return per.select(
        "nid", "hdd", _active_label(F.col("_a1")).alias("status_1"),
        _active_label(F.col("_a2")).alias("status_2"),
        F.when(a1 & ~a2, "Dropped Out").when(a2, "Active").otherwise("Not Active").alias("pair_status"),
        F.when(s1 < F.lit(d1), months_between_boundaries(s1, F.lit(d1))).alias("months_on_art_1"),
        F.when(s2 < F.lit(d2), months_between_boundaries(s2, F.lit(d2))).alias("months_on_art_2"))


def activity_matrices(tb: Tables, start="2018-05-21", periods: int = 13) -> DataFrame:
    """Per record and monthly period: ART start, exit, pickup, scheduled pickup, consultation.

    Period i covers [start + i months, start + i+1 months).  Each event is mapped
    to its period arithmetically and aggregated once; the long form pivots to
    the wide matrix with ``pivot('period', list(range(1, periods + 1)))``.
    """
    s0 = to_date_value(start)
    base = F.lit(s0)

    def period_of(d):
        m = months_between_boundaries(base, d)
        # step back one month when the day falls before the period's first day
        m = F.when(d < F.add_months(base, m), m - 1).otherwise(m)
        return F.when((m >= 1) & (m <= periods), m)

    pats = st.patient_records(tb)
    first, last = F.add_months(base, 1), F.date_sub(F.add_months(base, periods + 1), 1)

    def dated(events, **kinds):
        """One row for each of a row's dates that lies in a period."""
        of = F.array(*(F.struct(period_of(F.col(c)).alias("period"), F.lit(k).alias("kind")) for k, c in kinds.items()))
        near = functools.reduce(operator.or_, (F.col(c).between(first, last) for c in kinds.values()))
        return events.filter(near).select(*KEY, F.inline(of))

    events = (dated(tb.t_tarv, pickup="datatarv", next_pickup="dataproxima")
              .unionByName(dated(tb.t_seguimento, consultation="dataseguimento")).filter(F.col("period").isNotNull()))
    flags = (events.groupBy(*KEY, "period").agg(
        *[F.max((F.col("kind") == k).cast("int")).alias(k)
          for k in ("pickup", "next_pickup", "consultation")]))
    grid = pats.select(*KEY, "datainiciotarv", "datasaidatarv", "codestado",
                       F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("period"))
    ps = F.add_months(base, F.col("period"))
    pe = F.add_months(base, F.col("period") + 1)

    def inside(d):
        return F.coalesce((d >= ps) & (d < pe), F.lit(False))

    out = grid.join(flags, [*KEY, "period"], "left")
    return out.select(
        *KEY, F.col("period").cast("int").alias("period"), ps.alias("period_start"),
        inside(F.col("datainiciotarv")).cast("int").alias("initiated"),
        inside(F.col("datasaidatarv")).cast("int").alias("exited"),
        F.when(inside(F.col("datasaidatarv")), F.trim("codestado")).alias("exit_code"),
        *[F.coalesce(F.col(k), F.lit(0)).cast("int").alias(k)
          for k in ("pickup", "next_pickup", "consultation")])


MATRIX_MEASURES = ["initiated", "exited", "exit_code", "pickup", "next_pickup", "consultation"]


def activity_matrix_combined(tb: Tables, start="2018-05-21", periods: int = 13) -> DataFrame:
    """The six activity matrices side by side: one row per record, one column per measure and period.

    A pivot of the long form with the period values given, so the column set is
    fixed (6 x periods) and no discovery job runs.
    """
    long = activity_matrices(tb, start, periods)
    aggs = [F.max(F.when(F.col("period") == i, F.col(m))).alias(f"{m}_{i}")
            for m in MATRIX_MEASURES for i in range(1, periods + 1)]
    return long.groupBy(*KEY).agg(*aggs)
