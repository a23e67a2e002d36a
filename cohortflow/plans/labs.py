"""Laboratory trajectories: CD4 and viral load per patient number.

Lab analyses group by ``nid`` alone (trailing blanks removed), across source
files, because a patient's results follow the person rather than the record.
Exam and parameter codes compare ignoring case and surrounding blanks.

Per-patient selections are partial aggregates over structs; ranked histories
first collapse to one row per (nid, date) so a window only ever sees distinct
test dates.  The distribution summary finds exact order statistics by counting
distinct values instead of sorting every result in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.codes import cd4_severity, code, vl_suppression
from cohortflow.functions.dates import days_between, months_between_boundaries, to_date_value
from cohortflow.operators.events import earliest_per_key, latest_per_key, top_k_per_key
from cohortflow.session import stage_table
from cohortflow.sources.tables import KEY, Tables

VIRAL_LOAD = "CARGA VIRAL"
RUN_DATE = "2020-02-10"


def lab_rows(tb: Tables) -> DataFrame:
    """Typed lab results with normalised exam and parameter codes (``exam``, ``param``)."""
    return (tb.t_resultadoslaboratorio
            .withColumn("exam", code("codexame")).withColumn("param", code("codparametro")))


def is_exam(name: str) -> Column:
    return F.col("exam") == name


def _vl(tb: Tables) -> DataFrame:
    return lab_rows(tb).filter(is_exam(VIRAL_LOAD))


def _cd4(tb: Tables, kind: str | None = "ABSOLUTO") -> DataFrame:
    df = lab_rows(tb).filter(is_exam("CD4"))
    return df if kind is None else df.filter(F.col("param") == kind)


def start_per_nid(tb: Tables) -> DataFrame:
    """Earliest recorded ART start among the patient rows of each nid."""
    return tb.t_paciente.groupBy("nid").agg(F.min("datainiciotarv").alias("art_start"))


def cd4_first_last(tb: Tables, kind: str = "ABSOLUTO") -> DataFrame:
    """First and last CD4 of one kind per nid, their gap, and severity for absolute counts.

    Undated results sort first; on a date tie the largest result wins (NULL lowest).
    """
    r = _cd4(tb, kind).select("nid", F.col("dataresultado").alias("d"),
                              F.col("resultado").alias("r"))
    agg = r.groupBy("nid").agg(
        F.min(F.struct("d", F.col("r").isNull().alias("rn"), (-F.col("r")).alias("nr"),
                       "r")).alias("_f"),
        F.max(F.struct("d", "r")).alias("_l"))
    sev = cd4_severity if kind == "ABSOLUTO" else (lambda c: F.lit(None).cast("string"))
    f_d, f_r, l_d, l_r = (F.col("_f.d"), F.col("_f.r"), F.col("_l.d"), F.col("_l.r"))
    return agg.select(
        "nid", f_d.alias("first_date"), f_r.alias("first_result"), l_d.alias("last_date"),
        l_r.alias("last_result"), months_between_boundaries(f_d, l_d).alias("gap_months"),
        days_between(f_d, l_d).alias("gap_days"), sev(f_r).alias("first_severity"),
        sev(l_r).alias("last_severity"))


def _per_date(df: DataFrame) -> DataFrame:
    """One row per (nid, date): largest result and number of rows on that date."""
    return df.groupBy("nid", F.col("dataresultado").alias("test_date")).agg(
        F.max("resultado").alias("max_result"), F.count(F.lit(1)).alias("results"))


def cd4_first_next(tb: Tables) -> DataFrame:
    """Absolute CD4 on the first and second test dates (undated first), gap and distance from start."""
    per = _per_date(_cd4(tb))
    top = top_k_per_key(per, ["nid"], [F.col("test_date").asc_nulls_first()], 2)
    two = top.groupBy("nid").agg(
        F.max(F.when(F.col("rank") == 1, F.struct("test_date", "max_result"))).alias("_1"),
        F.max(F.when(F.col("rank") == 2, F.struct("test_date", "max_result"))).alias("_2"))
    out = two.join(start_per_nid(tb), "nid", "left")
    d1, d2, s = F.col("_1.test_date"), F.col("_2.test_date"), F.col("art_start")
    return out.select("nid", "art_start", d1.alias("date_1"), F.col("_1.max_result").alias("cd4_1"),
                      d2.alias("date_2"), F.col("_2.max_result").alias("cd4_2"),
                      days_between(d1, d2).alias("gap_days"),
                      days_between(s, d1).alias("days_from_start_1"),
                      days_between(s, d2).alias("days_from_start_2"))


def _ranked_dates(per: DataFrame, rank_col: str) -> DataFrame:
    w = Window.partitionBy("nid").orderBy("test_date")
    return per.withColumn(rank_col, F.row_number().over(w))


def cd4_matrix(tb: Tables) -> DataFrame:
    """Long form of the CD4 matrix: per nid and visit rank, date, row count, max and severity."""
    r = _cd4(tb).filter(F.col("dataresultado").isNotNull())
    per = r.groupBy("nid", F.col("dataresultado").alias("test_date")).agg(
        F.count(F.lit(1)).alias("results"), F.max("resultado").alias("max_result"),
        F.max(cd4_severity(F.col("resultado"))).alias("severity"))
    return (_ranked_dates(per, "visit_rank")
            .select("nid", F.col("visit_rank").cast("int").alias("visit_rank"), "test_date",
                    "results", "max_result", "severity"))


def vl_matrix(tb: Tables) -> DataFrame:
    """Long form of the VL matrix: per nid and test rank, date, largest result, row count."""
    r = _vl(tb).filter(F.col("dataresultado").isNotNull())
    per = _per_date(r)
    return (_ranked_dates(per, "rank")
            .select("nid", F.col("rank").cast("int").alias("rank"), "test_date",
                    F.col("max_result").alias("result"), "results"))


def _in_lists(long: DataFrame, **columns: str) -> DataFrame:
    """One row per nid with a list for each column, in the order of the test dates."""
    rows = F.sort_array(F.collect_list(F.struct("test_date", *(c for c in columns.values() if c != "test_date")))).alias("_v")
    return long.groupBy("nid").agg(rows).select("nid", *(F.col(f"_v.{c}").alias(n) for n, c in columns.items()))


def cd4_matrix_wide(tb: Tables) -> DataFrame:
    """Dates, counts and severities of all CD4 visits, one row per nid."""
    return _in_lists(cd4_matrix(tb), test_dates="test_date", results="max_result", severities="severity")


def vl_matrix_wide(tb: Tables) -> DataFrame:
    """Dates and results of all viral-load tests, one row per nid."""
    return _in_lists(vl_matrix(tb), test_dates="test_date", results="result")


def spread_lists(wide: DataFrame, lists: dict[str, str]) -> DataFrame:
    """A column per position and list, as many as the longest list needs; ``lists`` maps lists to name stems."""
    longest = wide.agg(F.max(F.size(next(iter(lists))))).first()[0] or 0
    return wide.select("nid", *(F.get(c, F.lit(i)).alias(f"{stem}_{i + 1}") for i in range(longest) for c, stem in lists.items()))


def vl_history(tb: Tables) -> DataFrame:
    """Distinct dated viral-load results per nid, numbered by test date, with a failure label."""
    r = (_vl(tb).filter(F.col("dataresultado").isNotNull())
         .select("nid", F.col("dataresultado").alias("test_date"), F.col("resultado").alias("result"))
         .distinct())
    # dense_rank over the distinct rows numbers each nid's distinct test dates.
    sequence = F.dense_rank().over(Window.partitionBy("nid").orderBy("test_date"))
    return r.select("nid", "test_date", "result", sequence.cast("int").alias("sequence"),
                    vl_suppression(F.col("result"), "NOT FAILED", "FAILED").alias("label"))


def tx_pvls(tb: Tables, run_date=RUN_DATE, months_on_art: int = 3, cutoff_first: bool = False) -> DataFrame:
    """Latest viral load per nid, kept when dated in the past year with enough months on ART.

    The latest result of any date is chosen before the date window is applied, so a result
    entered after ``run_date`` hides earlier ones.  With ``cutoff_first``, later results are
    left out first, which lets an old run date be reported again.
    """
    rd = F.lit(to_date_value(run_date))
    r = _vl(tb).filter(F.col("dataresultado").isNotNull()).select(
        "nid", F.col("dataresultado").alias("d"), F.col("resultado").alias("r"))
    if cutoff_first:
        r = r.filter(F.col("d") <= rd)
    last = latest_per_key(r, ["nid"], ["d", "r"])
    out = last.join(start_per_nid(tb), "nid", "left").withColumn(
        "months_on_art", months_between_boundaries(F.col("art_start"), rd))
    keep = ((F.add_months(rd, -12) <= F.col("d")) & (F.col("d") <= rd)
            & (F.col("months_on_art") >= months_on_art))
    return out.filter(keep).select("nid", F.col("d").alias("vl_date"), F.col("r").alias("vl_result"),
                                   vl_suppression(F.col("r")).alias("vl_status"), "months_on_art")


def tx_pvls_any_result(tb: Tables, as_of="2019-12-21") -> DataFrame:
    """Each distinct suppression status a nid had in the year up to the date, with its latest date."""
    e = F.lit(to_date_value(as_of))
    r = _vl(tb).filter((F.col("dataresultado") > F.add_months(e, -12)) & (F.col("dataresultado") <= e)
                       & F.col("resultado").isNotNull())
    return (r.groupBy("nid", vl_suppression(F.col("resultado")).alias("vl_status"))
            .agg(F.max("dataresultado").alias("last_date")))


def vl_confirmed_failure(tb: Tables, threshold: float = 1000.0, within_months: int = 3,
                         after_months: int = 6) -> DataFrame:
    """Earliest pair of consecutive test dates both above the threshold, close together, after 6 months on ART."""
    per = _per_date(_vl(tb).filter(F.col("dataresultado").isNotNull()))
    w = Window.partitionBy("nid").orderBy("test_date")
    pairs = (per.withColumn("_d1", F.lag("test_date").over(w))
             .withColumn("_r1", F.lag("max_result").over(w))
             .join(start_per_nid(tb), "nid", "left")
             .filter((F.col("_r1") > threshold) & (F.col("max_result") > threshold)
                     & (F.col("test_date") <= F.add_months(F.col("_d1"), within_months))
                     & (F.col("_d1") >= F.add_months(F.col("art_start"), after_months))))
    first = earliest_per_key(pairs.select("nid", "_d1", "test_date", "_r1", "max_result"),
                             ["nid"], ["_d1", "test_date", "_r1", "max_result"])
    return first.select("nid", F.col("_d1").alias("first_date"), F.col("test_date").alias("confirm_date"),
                        F.col("_r1").alias("first_result"), F.col("max_result").alias("confirm_result"))


def latest_viral_load(tb: Tables, as_of) -> DataFrame:
    """Date ``d`` and result ``r`` of each record's latest viral load in the year up to the date."""
    e = F.lit(to_date_value(as_of))
    r = _vl(tb).filter((F.col("dataresultado") > F.add_months(e, -12)) & (F.col("dataresultado") <= e)
                       & F.col("resultado").isNotNull())
    return latest_per_key(r.select(*KEY, F.col("dataresultado").alias("d"), F.col("resultado").alias("r")), KEY, ["d", "r"])


def vl_coverage_suppression(tb: Tables, as_of="2019-12-21") -> DataFrame:
    """Per facility: active records, those with a viral load in the past year, and suppressed ones."""
    from cohortflow.plans.treatment import tx_curr_status

    active = tx_curr_status(tb, as_of).filter(F.col("status") == "Active").select(*KEY, "hdd")
    agg = active.join(latest_viral_load(tb, as_of), KEY, "left").groupBy("hdd").agg(
        F.expr("count(nid, accessfilepath)").alias("active"), F.count("d").alias("with_vl"),
        F.count(F.when(F.col("r") < 1000, 1)).alias("suppressed"))
    return agg.select("hdd", "active", "with_vl", "suppressed",
                      (F.col("with_vl") / F.col("active")).alias("coverage"),
                      F.when(F.col("with_vl") > 0, F.col("suppressed") / F.col("with_vl"))
                      .alias("suppression"))


PERCENTILES = [1, 5, 10, 25, 50, 75, 90, 95, 99]


#: Slices of values for each factor of e: neighbouring slices differ by less than half a percent.
SLICES = 256


def _slice_of(x: Column) -> Column:
    """A number that never falls as ``x`` grows, equal for values that are close together."""
    return (F.signum(x) * F.floor(F.log1p(F.abs(x)) * SLICES)).cast("int")


def summarize_detail(values: DataFrame, group: str, value: str) -> DataFrame:
    """Count, mean, SD, variance, skewness, kurtosis, nine percentiles and four extremes per group.

    Percentile p of sorted x1..xn uses h = n*p/100: the mean of x_h and x_h+1 when h is whole,
    else x_ceil(h).  Percentiles and extremes are exact ranks.  The input is read once, to count
    each group's distinct values; these are written to the shared checkpoint folder and serve
    all that follows.  Values fall into slices that depend on nothing but the value, so the
    counts of a group's slices, whose number is bounded, tell which slice holds a rank, and only
    those slices are put in order.  Rows without group or value are left out.
    """
    counts = stage_table(values.select(F.col(group).alias("g"), F.col(value).cast("double").alias("x")).dropna()
                         .groupBy("g", "x").agg(F.count("*").alias("c")).withColumn("s", _slice_of(F.col("x"))), "value-counts")
    means = counts.groupBy("g").agg(F.sum("c").alias("n"), (F.sum(F.col("c") * F.col("x")) / F.sum("c")).alias("mean"))
    off = F.col("x") - F.col("mean")
    n, m2, m3, m4 = (F.col(c) for c in ("n", "m2", "m3", "m4"))
    moments = (counts.join(means, "g").groupBy("g", "n", "mean").agg(*(F.sum(F.col("c") * off ** k).alias(f"m{k}") for k in (2, 3, 4)))
               .select("g", "n", "mean", F.try_divide(m2, n - 1).alias("variance"),
                       F.try_divide(m3 / n, (m2 / n) ** 1.5).alias("skewness"), F.try_divide(m4 / n, (m2 / n) ** 2).alias("kurtosis")))

    ranks = {}
    for p in PERCENTILES:
        whole = F.col("n") * p % 100 == 0
        below = F.floor(F.col("n") * p / 100)
        ranks[f"p{p}a"], ranks[f"p{p}b"] = F.when(whole, below).otherwise(below + 1), below + 1
    for i in range(1, 5):
        ranks[f"smallest_{i}"], ranks[f"largest_{i}"] = F.lit(i), F.col("n") - i + 1
    wanted = F.array(*(F.struct(F.lit(t).alias("t"), k.cast("long").alias("k")) for t, k in ranks.items()))

    def within(ranks: Column, before: Column, held: Column) -> Column:
        return F.filter(ranks, lambda r: (r["k"] > before) & (r["k"] <= before + held))

    earlier = Window.partitionBy("g").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    slices = (counts.groupBy("g", "s").agg(F.sum("c").alias("held"))
              .withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0))).join(means.select("g", "n"), "g")
              .select("g", "s", "before", within(wanted, F.col("before"), F.col("held")).alias("ranks")).filter(F.size("ranks") > 0))
    lower = Window.partitionBy("g", "s").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    hits = (counts.join(slices, ["g", "s"]).withColumn("before", F.col("before") + F.coalesce(F.sum("c").over(lower), F.lit(0)))
            .select("g", "x", F.explode(within(F.col("ranks"), F.col("before"), F.col("c"))).alias("r")))
    found = hits.groupBy("g").agg(*(F.max(F.when(F.col("r.t") == t, F.col("x"))).alias(t) for t in ranks))
    return moments.join(found, "g").select(
        F.col("g").alias(group), "n", "mean", F.sqrt("variance").alias("sd"), "variance", "skewness", "kurtosis",
        *(((F.col(f"p{p}a") + F.col(f"p{p}b")) / 2.0).alias(f"p{p}") for p in PERCENTILES),
        *(f"{end}_{i}" for end in ("smallest", "largest") for i in range(1, 5)))


def summarize_vl_by_year(tb: Tables) -> DataFrame:
    """Distribution of viral-load results per calendar year (every row counts, copies included)."""
    r = (_vl(tb).filter(F.col("dataresultado").isNotNull() & F.col("resultado").isNotNull())
         .select(F.year("dataresultado").alias("year"), F.col("resultado").alias("x")))
    return summarize_detail(r, "year", "x")


def clean_lab_results_split(tb: Tables, vl_max: float = 1e7) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined): each input row lands in exactly one of the two.

    Dropped: undated; NULL result outside PCR (whose result is the parameter
    text); viral load at or above ``vl_max``; negative CD4.  Kept negative viral
    loads are below detection and become 0.
    """
    r = lab_rows(tb)
    reason = (F.when(F.col("dataresultado").isNull(), "undated")
              .when(F.col("resultado").isNull() & (F.coalesce(F.col("exam"), F.lit("")) != "PCR"),
                    "no result")
              .when(is_exam(VIRAL_LOAD) & (F.col("resultado") >= vl_max), "implausible viral load")
              .when(is_exam("CD4") & (F.col("resultado") < 0), "negative CD4"))
    tagged = r.withColumn("reason", reason)
    below = is_exam(VIRAL_LOAD) & (F.col("resultado") < 0)
    kept = tagged.filter(F.col("reason").isNull()).select(
        *KEY, "codexame", "codparametro",
        F.when(below, F.lit(0.0)).otherwise(F.col("resultado")).alias("result"),
        F.coalesce(below, F.lit(False)).cast("int").alias("below_detection"),
        F.col("dataresultado").alias("test_date"), F.col("datapedido").alias("request_date"))
    dropped = tagged.filter(F.col("reason").isNotNull()).drop("exam", "param")
    return kept, dropped


def clean_lab_results(tb: Tables) -> DataFrame:
    return clean_lab_results_split(tb)[0]
