"""Inputs and rules shared by every current-on-treatment definition.

For each patient record K = (nid, accessfilepath) and evaluation date E the
inputs are: the latest pickup on or before E and the next date written on
that same row (P, NP), the latest consultation likewise (C, NC), the recorded
start S, the revised start S' = earlier of S and the first pickup by E, the
exit date X and exit code.  Each definition is then a pure projection of
those columns, so one definition evaluated on many dates costs one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.codes import DEATH_CODES, TRANSFER_CODE, code, exit_label
from cohortflow.functions.dates import as_date, to_date_value
from cohortflow.operators.events import date_order_key, dates_array, latest_dated, latest_per_key
from cohortflow.sources.tables import KEY, Tables

PATIENT_COLS = ["hdd", "sexo", "datanasc", "idade", "meses", "current_age", "codproveniencia",
                "dataabertura", "datadiagnostico", "datainiciotarv", "datasaidatarv", "codestado"]


def patient_records(tb: Tables) -> DataFrame:
    """One row per distinct K of t_paciente.

    When the rows of one K differ, one whole row is kept (the greatest by its
    columns in declared order), so values never mix across rows.
    """
    return latest_per_key(tb.t_paciente, KEY, PATIENT_COLS)


def _pickups_as_of(tb: Tables, as_of) -> DataFrame:
    t = tb.t_tarv.filter(F.col("datatarv") <= as_of_lit(as_of))
    order = date_order_key("datatarv", "dataproxima", "dias")
    return (t.withColumn("_ord", order).groupBy(*KEY)
            .agg(F.min("datatarv").alias("first_pickup"),
                 F.max_by("datatarv", "_ord").alias("P"), F.max_by("dataproxima", "_ord").alias("NP"),
                 F.max_by("dias", "_ord").alias("dias")))


def _consults_as_of(tb: Tables, as_of) -> DataFrame:
    s = tb.t_seguimento.filter(F.col("dataseguimento") <= as_of_lit(as_of))
    return (latest_dated(s, KEY, "dataseguimento", "dataproximaconsulta")
            .select(*KEY, F.col("dataseguimento").alias("C"), F.col("dataproximaconsulta").alias("NC")))


def as_of_lit(as_of) -> Column:
    return as_date(as_of)


def _shape(patients: DataFrame) -> DataFrame:
    return patients.select(
        *KEY, "hdd", "sexo", "datanasc", "idade", "codproveniencia", "dataabertura",
        F.col("datainiciotarv").alias("S"), F.col("datasaidatarv").alias("X"),
        F.col("codestado").alias("code"))


def status_inputs(tb: Tables, as_of) -> DataFrame:
    """Status inputs of every patient record at one date (column ``eval_date`` is E)."""
    e = to_date_value(as_of)
    base = _shape(patient_records(tb)).withColumn("eval_date", F.lit(e))
    out = (base.join(_pickups_as_of(tb, e), KEY, "left")
           .join(_consults_as_of(tb, e), KEY, "left"))
    return out.withColumn("S2", F.least("S", "first_pickup"))


def _latest_by_date(events: DataFrame, dates: Sequence, date_col: str, next_col: str, *ties: str) -> DataFrame:
    """Per K, ``_rows``: the latest row up to each date that has new rows since the date before.

    Each event belongs to the first date on or after it, so a task sends at most one row per
    record and date.
    """
    at = F.size(F.filter(dates_array(dates), lambda e: e < F.col(date_col)))
    cols = [date_col, next_col, *ties]
    per_date = (events.filter(F.col(date_col) <= F.lit(dates[-1])).withColumn("_at", at)
                .withColumn("_ord", date_order_key(*cols)).groupBy(*KEY, "_at")
                .agg(F.min(date_col).alias("_first"), *(F.max_by(c, "_ord").alias(c) for c in cols)))
    return per_date.groupBy(*KEY).agg(F.collect_list(F.struct("_at", "_first", *cols)).alias("_rows"))


def status_inputs_at_dates(tb: Tables, dates: Sequence) -> DataFrame:
    """Status inputs of every patient record on each date, from one scan per event table."""
    dates = sorted({to_date_value(d) for d in dates})
    picks = _latest_by_date(tb.t_tarv, dates, "datatarv", "dataproxima", "dias").withColumnRenamed("_rows", "_p")
    cons = _latest_by_date(tb.t_seguimento, dates, "dataseguimento", "dataproximaconsulta").withColumnRenamed("_rows", "_c")

    def up_to_date(rows: str) -> Column:
        return F.filter(rows, lambda r: r["_at"] <= F.col("_i"))

    out = (_shape(patient_records(tb)).join(picks, KEY, "left").join(cons, KEY, "left")
           .select("*", F.posexplode(dates_array(dates)).alias("_i", "eval_date"))
           .withColumns({"_p": up_to_date("_p"), "_c": up_to_date("_c")})
           .withColumns({"_last_p": F.array_max("_p"), "_last_c": F.array_max("_c"),
                         "first_pickup": F.array_min(F.col("_p._first"))})
           .withColumns({"P": F.col("_last_p.datatarv"), "NP": F.col("_last_p.dataproxima"), "dias": F.col("_last_p.dias"),
                         "C": F.col("_last_c.dataseguimento"), "NC": F.col("_last_c.dataproximaconsulta")})
           .drop("_i", "_p", "_c", "_last_p", "_last_c"))
    return out.withColumn("S2", F.least("S", "first_pickup"))


# ---------------------------------------------------------------- rules

def _e_seen(c) -> Column:
    """E as the status rules see it: NULL for a record with no pickup by E."""
    return F.when(F.col("P").isNotNull(), F.col("eval_date"))


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def active_scheduled(grace: int, start: str = "S2", need_both_next: bool = False,
                     exit_rule: str = "any", strict_exit: bool = False) -> Column:
    """Active under a scheduled-appointment definition with ``grace`` days.

    ``exit_rule`` 'any' lets a later pickup *or* consultation override an exit;
    'both' needs both later (the older definition).  A pending consultation overrides
    an exit too, even a death, unless ``strict_exit`` is set.
    """
    P, NP, C, NC, X = (F.col(c) for c in ("P", "NP", "C", "NC", "X"))
    e = _e_seen(None)
    lo = F.date_sub(e, grace)
    if exit_rule == "any":
        exit_ok = X.isNull() | (X > e) | (X < P) | (X < C)
    else:
        exit_ok = X.isNull() | (X > e) | ((X < P) & (X < C))
    due = ((NC >= lo) | (NP >= lo)) & exit_ok if strict_exit else (NC >= lo) | ((NP >= lo) & exit_ok)
    cond = F.col("dataabertura").isNotNull() & (F.col(start) < e) & due
    if need_both_next:
        cond = cond & NP.isNotNull() & NC.isNotNull()
    return _true(cond)


def outcome_scheduled(active: Column, grace: int, step_later_contact: bool = True,
                      step_no_dates: bool = True, strict_first_step: bool = True) -> Column:
    """Outcome of a scheduled definition, first match wins.

    Steps: exit label when the exit is on or before E (and, if
    ``strict_first_step``, not before the last pickup and consultation); LTFU
    without an exit code; LTFU when a later contact follows the exit
    (``step_later_contact``); LTFU with no dates at all (``step_no_dates``);
    Active; then, with E known for everyone, LTFU when overdue and not exited,
    and the exit label when an exit is recorded by E.
    """
    P, NP, C, NC, X, cd = (F.col(c) for c in ("P", "NP", "C", "NC", "X", "code"))
    E = F.col("eval_date")
    e = _e_seen(None)
    lab = exit_label("code")
    na = ~active
    step1 = na & cd.isNotNull() & (X <= e)
    if strict_first_step:
        step1 = step1 & (X >= P) & (X >= C)
    chain = F.when(_true(step1), lab).when(na & cd.isNull(), "LTFU")
    if step_later_contact:
        chain = chain.when(_true((na & (X < P)) | (X < C)), "LTFU")
    if step_no_dates:
        chain = chain.when(na & P.isNull() & NP.isNull() & NC.isNull(), "LTFU")
    lo = F.date_sub(E, grace)
    chain = (chain.when(active, "Active")
             .when(_true(((X > E) | X.isNull()) & ((NP < lo) | (NC < lo))), "LTFU")
             .when(_true(na & cd.isNotNull() & (X <= E) & ((P < E) | (C < E))), lab))
    return chain


def status_label(active: Column) -> Column:
    return F.when(active, "Active").otherwise("Not Active")


def active_recent_activity(window_days: int = 30) -> Column:
    """Older definition: a pickup or visit in the last ``window_days`` or a pending pickup."""
    P, NP, C, X = (F.col(c) for c in ("P", "NP", "C", "X"))
    E = F.col("eval_date")
    lo = F.date_sub(E, window_days)
    cond = (F.col("S") < E) & ((C >= lo) | (NP >= E)
                               | ((P >= lo) & (X.isNull() | (X > E) | ((X < E) & (X < P)))))
    return _true(cond)


def outcome_retention_style(active: Column, exit_before: Column) -> Column:
    """Active; else Transferred Out or Dead for an exit before the date; else LTFU."""
    cd = code("code")
    return (F.when(active, "Active")
            .when(_true(exit_before & (cd == TRANSFER_CODE)), "Transferred Out")
            .when(_true(exit_before & cd.isin(*DEATH_CODES)), "Dead")
            .otherwise("LTFU"))
