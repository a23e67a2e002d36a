"""Programme reports on top of treatment status: who is counted, who left, who came back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.codes import code, dispensing_class, exit_label, folded
from cohortflow.functions.dates import days_between, to_date_value, years_between_boundaries
from cohortflow.operators.events import line_up
from cohortflow.plans import labs, treatment
from cohortflow.plans import status as st
from cohortflow.plans.facilities import facility_attribute
from cohortflow.sources.tables import KEY, Tables

QUARTER_ENDS = ("2019-09-21", "2019-12-21")
AREAS = ["province", "district", "hdd"]


def _with_area(tb: Tables, df: DataFrame, **columns: str) -> DataFrame:
    """``df`` with facility columns, spellings folded; NULL where the facility's rows disagree."""
    for out, column in columns.items():
        df = df.join(facility_attribute(tb, column, out, folded), ["hdd", "accessfilepath"], "left")
    return df


def _count_if(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def active_by_province(tb: Tables, dates=QUARTER_ENDS) -> DataFrame:
    """Active patients, facilities with records and facilities with active records, per date and province.

    A province that loses patients together with facilities points to missing data.
    """
    df = _with_area(tb, treatment.aging_snapshot_at_dates(tb, dates), province="provincia", facility="designacao")
    active = F.col("outcome") == "Active"
    return df.groupBy("eval_date", "province").agg(
        F.count_distinct(F.when(active, F.col("nid"))).alias("active_patients"),
        F.count_distinct("facility").alias("facilities"),
        F.count_distinct(F.when(active, F.col("facility"))).alias("active_facilities"))


def active_with_exit(tb: Tables, as_of="2019-12-21") -> DataFrame:
    """Records counted as active although an exit is recorded by the date.

    ``seen_after_exit`` is 0 where only a pending appointment outweighs the exit.
    """
    last = F.greatest("last_pickup", "last_consultation")
    return (treatment.tx_curr_status(tb, as_of)
            .filter((F.col("status") == "Active") & (F.col("exit_date") <= F.lit(to_date_value(as_of))))
            .select(*KEY, "hdd", "exit_date", exit_label("exit_code").alias("exit_label"), last.alias("last_visit"),
                    F.greatest("next_pickup", "next_consultation").alias("next_appointment"),
                    F.coalesce(last > F.col("exit_date"), F.lit(False)).cast("int").alias("seen_after_exit")))


def status_by_time_on_art(tb: Tables, as_of="2019-12-21") -> DataFrame:
    """Records per outcome and calendar years on ART; exactly five years lies in no band."""
    years = F.when(F.col("last_pickup").isNotNull(), years_between_boundaries(F.col("art_start"), F.lit(to_date_value(as_of))))
    y = F.col("years_on_art")
    band = (F.when(y < 1, "LT_1_Year_ART").when(y <= 2, "1_3_Years_ART").when(y <= 4, "3_5_Years_ART")
            .when(y > 5, "GT_5_Years_ART"))
    return (treatment.tx_curr_status(tb, as_of).groupBy(years.cast("int").alias("years_on_art"), "outcome")
            .agg(F.count("*").alias("patients")).select("years_on_art", "outcome", band.alias("time_on_art"), "patients"))


def treatment_episodes(tb: Tables, as_of="2019-12-21", grace: int = 28, days_supplied: int = 30) -> DataFrame:
    """Episodes of unbroken drug supply of every record, and how each ended.

    An episode goes on while the next pickup comes at most ``grace`` days after the last one
    ran out.  A pickup without a next date lasts ``days_supplied`` days.
    """
    e = F.lit(to_date_value(as_of))
    by_day = Window.partitionBy(*KEY).orderBy("day")
    days = (tb.t_tarv.filter(F.col("datatarv") <= e).groupBy(*KEY, F.col("datatarv").alias("day"))
            .agg(F.max("dataproxima").alias("due"))
            .withColumn("due", F.coalesce("due", F.date_add("day", days_supplied)))
            .withColumn("_late", F.coalesce(F.col("day") > F.date_add(F.lag("due").over(by_day), grace), F.lit(True)))
            .withColumn("episode", F.sum(F.col("_late").cast("int")).over(by_day).cast("int")))
    back = F.lead("first_pickup").over(Window.partitionBy(*KEY).orderBy("episode"))
    return (days.groupBy(*KEY, "episode")
            .agg(F.min("day").alias("first_pickup"), F.max("day").alias("last_pickup"), F.count("*").alias("pickup_days"),
                 F.max_by("due", "day").alias("due_date"))
            .withColumn("_back", back)
            .select(*KEY, "episode", "first_pickup", "last_pickup", "pickup_days", "due_date",
                    F.when(F.col("_back").isNotNull(), "returned").when(F.col("due_date") >= F.date_sub(e, grace), "ongoing")
                    .otherwise("interrupted").alias("ended"),
                    days_between(F.col("due_date"), F.col("_back")).alias("days_to_return")))


def time_to_treatment(tb: Tables, since="2015-10-01") -> DataFrame:
    """Days from diagnosis to the start of treatment, per district and quarter of diagnosis."""
    found = st.patient_records(tb).filter(F.col("datadiagnostico") >= F.lit(to_date_value(since)))
    days = days_between(F.col("datadiagnostico"), F.col("datainiciotarv"))
    return (_with_area(tb, found, province="provincia", district="distrito").withColumn("_days", days)
            .groupBy("province", "district", F.trunc("datadiagnostico", "quarter").alias("quarter_start"))
            .agg(F.count("*").alias("diagnosed"), _count_if(F.col("_days") >= 0).alias("started"),
                 _count_if(F.col("_days") == 0).alias("same_day"), _count_if(F.col("_days") < 0).alias("started_before"),
                 _count_if(F.col("datainiciotarv").isNull()).alias("not_started"),
                 F.median(F.when(F.col("_days") >= 0, F.col("_days"))).alias("median_days")))


def ltfu_found_elsewhere(tb: Tables, as_of="2019-12-21") -> DataFrame:
    """Records lost to follow-up, with the first later visit of the same person at another facility.

    A person is one number, birth date and sex.  Only people with records at several facilities
    can be found elsewhere, so only their visits are kept.  These, one per person, facility and
    day, and lost records are lined up from the latest date back.  Each visit carries the next
    one at another facility, which serves a record whose next visit was at its own.
    """
    e = F.lit(to_date_value(as_of))
    who = ["nid", "datanasc", "_sex"]
    people = (st.patient_records(tb).withColumn("_sex", code("sexo")).select(*KEY, "hdd", "datanasc", "_sex"))
    lost = (treatment.tx_curr_status(tb, as_of).filter(F.col("outcome") == "LTFU")
            .select(*KEY, "hdd", F.greatest("last_pickup", "last_consultation").alias("last_seen"))
            .join(people.drop("hdd"), KEY, "left"))
    dates = (tb.t_tarv.select(*KEY, F.col("datatarv").alias("found_date"))
             .unionByName(tb.t_seguimento.select(*KEY, F.col("dataseguimento").alias("found_date"))).filter(F.col("found_date") <= e))
    known = people.dropna(subset=[*who, "hdd"])
    several = known.groupBy(*who).agg(F.min("hdd").alias("_a"), F.max("hdd").alias("_b")).filter("_a < _b")
    # a hash join holds these few records and lets the visits pass, where a merge join would sort every visit
    seen = (dates.join(known.join(several, who, "left_semi").hint("shuffle_hash"), KEY)
            .select(*who, "found_date", F.col("hdd").alias("found_hdd")).distinct())
    lined, later = line_up(seen, lost.select(*who, "accessfilepath", "hdd", "last_seen"), who, "found_date", "last_seen", later=True)
    following, own = F.col("_next.found_hdd"), F.col("_moment.hdd")
    found = (lined.withColumn("_next", F.last("_event", ignorenulls=True).over(later.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("_other", F.last(F.when(following != F.col("_event.found_hdd"), F.col("_next")), ignorenulls=True).over(later))
             .filter(F.col("_moment").isNotNull())
             .withColumn("_f", F.when(following != own, F.col("_next")).when(following == own, F.col("_other"))))
    return found.select("_moment.nid", "_moment.accessfilepath", "_moment.hdd", "_moment.last_seen", "_f.found_date", "_f.found_hdd",
                        F.when(F.col("_f").isNotNull(), "Transferred Out").otherwise("LTFU").alias("corrected_outcome"))


def quarterly_programme_report(tb: Tables, start=QUARTER_ENDS[0], end=QUARTER_ENDS[1]) -> DataFrame:
    """Gains, losses, viral load and multi-month supply for every facility, district, province and the nation.

    Records are counted per facility first; the upper levels add those counts up.
    """
    d1, d2 = F.lit(to_date_value(start)), F.lit(to_date_value(end))
    at_end = F.col("eval_date") == d2
    both = (treatment.tx_curr_inputs_at_dates(tb, [start, end]).groupBy(*KEY, "hdd")
            .agg(F.max((F.col("eval_date") == d1) & (F.col("status") == "Active")).alias("_a1"),
                 F.max(at_end & (F.col("status") == "Active")).alias("_a2"), F.max(F.when(at_end, F.col("outcome"))).alias("_o"),
                 F.max(F.when(at_end, F.col("S2"))).alias("_start"), F.max(F.when(at_end, F.col("dias"))).alias("_dias"))
            .join(labs.latest_viral_load(tb, end), KEY, "left"))
    a1, a2 = F.col("_a1"), F.col("_a2")
    left, came = a1 & ~a2, a2 & ~a1
    outcome, new = F.coalesce("_o", F.lit("")), F.coalesce(F.col("_start") > d1, F.lit(False))
    counts = {"active_start": a1, "died": left & (outcome == "Dead"), "transferred": left & (outcome == "Transferred Out"),
              "lost": left & ~outcome.isin("Dead", "Transferred Out"), "started": came & new, "returned": came & ~new,
              "active_end": a2, "with_vl": a2 & F.col("d").isNotNull(), "suppressed": a2 & (F.col("r") < 1000),
              "on_mdd": a2 & dispensing_class(F.col("_dias")).isin("3M", "6M")}
    facilities = (_with_area(tb, both, province="provincia", district="distrito").groupBy(*AREAS)
                  .agg(*(_count_if(c).alias(n) for n, c in counts.items())))
    level = F.element_at(F.create_map(*(F.lit(x) for x in (0, "facility", 1, "district", 3, "province", 7, "nation"))),
                         F.col("_level").cast("int"))
    return (facilities.rollup(*AREAS).agg(F.grouping_id().alias("_level"), *(F.sum(n).alias(n) for n in counts))
            .select(level.alias("level"), *AREAS, *counts))


def check_equal_totals(report: DataFrame) -> None:
    """Fail unless every level of the quarterly report adds up to the same totals."""
    counts = [c for c in report.columns if c not in ("level", *AREAS)]
    totals = report.groupBy("level").agg(*(F.sum(c).alias(c) for c in counts)).select(*counts).distinct().count()
    if totals > 1:
        raise ValueError("the levels of the quarterly report have different totals")
