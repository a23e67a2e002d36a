"""Patient summary, named analyst views and regimen reports.

The summary is one row per patient record.  Each child table is reduced to one
row per K by a partial aggregate before it is joined, so no join multiplies
rows and no DISTINCT is needed to hide fan-out.  The views attach patient
context (facility, sex, birth, start) to every lab, observation or
consultation row; that context comes from the patient table alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.codes import (age_band_years, age_group, code, folded, sex,
                                        vl_suppression)
from cohortflow.functions.dates import days_between, to_date_value, years_between_boundaries
from cohortflow.operators.events import latest_dated, latest_per_key, top_k_per_key
from cohortflow.plans.facilities import facility_geography
from cohortflow.plans.labs import VIRAL_LOAD, is_exam, lab_rows
from cohortflow.plans.status import patient_records
from cohortflow.sources.tables import KEY, Tables

SUMMARY_DATE = "2020-02-10"


def patient_context(tb: Tables) -> DataFrame:
    """hdd, sex, birth date and recorded ART start per K."""
    return patient_records(tb).select(*KEY, "hdd", sex("sexo").alias("sex"),
                                      F.col("datanasc").alias("birth_date"),
                                      F.col("datainiciotarv").alias("art_start"))


def last_pickups(tb: Tables, as_of=SUMMARY_DATE) -> DataFrame:
    """Latest pickup strictly before ``as_of`` per K (then latest next date), with its regimen."""
    t = tb.t_tarv.filter(F.col("datatarv") < F.lit(to_date_value(as_of)))
    return latest_per_key(t, KEY, ["datatarv", "dataproxima"], ["codregime"]).select(
        *KEY, F.col("datatarv").alias("last_pickup"), F.col("dataproxima").alias("last_next_pickup"),
        F.col("codregime").alias("last_regimen"))


def patient_summary(tb: Tables, as_of=SUMMARY_DATE) -> DataFrame:
    """One summary row per patient record; only events dated strictly before ``as_of`` count."""
    e = F.lit(to_date_value(as_of))
    pats = patient_records(tb)
    geo = facility_geography(tb, strict=False)
    preg = tb.t_adulto.groupBy(*KEY).agg(F.max("gravida").alias("pregnant"))
    # First starting pickup and last pickup per record in one aggregate over one scan.
    t = tb.t_tarv.filter(F.col("datatarv") < e)
    starts = code("tipotarv") == "INICIA"
    picks = t.groupBy(*KEY).agg(
        F.min(F.when(starts, F.struct("datatarv", "codregime"))).alias("_f"),
        F.max(F.struct("datatarv", "dataproxima", "codregime")).alias("_l")).select(
        *KEY, F.col("_f.datatarv").alias("first_pickup"), F.col("_f.codregime").alias("first_regimen"),
        F.col("_l.datatarv").alias("last_pickup"), F.col("_l.dataproxima").alias("last_next_pickup"),
        F.col("_l.codregime").alias("last_regimen"))
    s = tb.t_seguimento.filter(F.col("dataseguimento") < e)
    cons = latest_dated(s, KEY, "dataseguimento", "dataproximaconsulta").select(
        *KEY, F.col("dataseguimento").alias("last_consultation"),
        F.col("dataproximaconsulta").alias("last_next_consultation"))
    # Last PCR, first and last viral load per record in one aggregate over one scan.
    # The first viral load on a day is the largest non-NULL result.
    labs = lab_rows(tb).filter(F.col("dataresultado") < e)
    is_pcr, is_vl = is_exam("PCR"), is_exam(VIRAL_LOAD)
    d, r = F.col("dataresultado").alias("d"), F.col("resultado").alias("r")
    lab = labs.filter(is_pcr | is_vl).groupBy(*KEY).agg(
        F.max(F.when(is_pcr, F.struct("dataresultado", "codparametro"))).alias("_p"),
        F.min(F.when(is_vl, F.struct(d, F.col("resultado").isNull().alias("n"),
                                     (-F.col("resultado")).alias("m"), r))).alias("_f"),
        F.max(F.when(is_vl, F.struct(d, r))).alias("_l")).select(
        *KEY, F.col("_p.dataresultado").alias("last_pcr_date"), F.col("_p.codparametro").alias("pcr_result"),
        F.col("_f.d").alias("first_vl_date"), F.col("_f.r").alias("first_vl"),
        F.col("_l.d").alias("last_vl_date"), F.col("_l.r").alias("last_vl"))
    grp = latest_per_key(tb.t_gaac_actividades.filter(F.col("datainscricao") < e),
        KEY, ["datainscricao", "numgaac"]).select(*KEY, F.col("numgaac").alias("group_number"))
    out = pats.join(geo, ["hdd", "accessfilepath"], "left")
    for part in (preg, picks, cons, lab, grp):
        out = out.join(part, KEY, "left")
    return out.select(
        *KEY, "hdd", "province", "district", "facility", sex("sexo").alias("sex"),
        F.col("datanasc").alias("birth_date"), F.col("datainiciotarv").alias("art_start"),
        F.col("datasaidatarv").alias("exit_date"), F.col("codestado").alias("exit_code"),
        "pregnant", "first_pickup", "first_regimen", "last_pickup", "last_next_pickup",
        "last_regimen", "last_consultation", "last_next_consultation", "last_pcr_date",
        "pcr_result", "first_vl_date", "first_vl", "last_vl_date", "last_vl", "group_number",
        days_between(e, F.col("datainiciotarv")).alias("time_on_art_days"))


# ------------------------------------------------------------------ views

CONTEXT = ["hdd", "sex", "birth_date", "art_start"]


def _with_context(tb: Tables, rows: DataFrame) -> DataFrame:
    return rows.join(patient_context(tb), KEY, "left")


def view_viral_load(tb: Tables) -> DataFrame:
    """Every viral-load row with patient context and suppression class."""
    r = lab_rows(tb).filter(is_exam(VIRAL_LOAD))
    return _with_context(tb, r).select(
        *KEY, *CONTEXT, F.col("dataresultado").alias("test_date"),
        F.col("datapedido").alias("request_date"), F.col("resultado").alias("result"),
        F.col("codparametro").alias("parameter"), vl_suppression(F.col("resultado")).alias("vl_status"))


def view_cd4(tb: Tables) -> DataFrame:
    """Absolute and percent CD4 rows with patient context."""
    r = lab_rows(tb).filter(is_exam("CD4") & F.col("param").isin("ABSOLUTO", "PERCENTUAL"))
    return _with_context(tb, r).select(*KEY, *CONTEXT, F.col("param").alias("kind"),
                                       F.col("dataresultado").alias("test_date"),
                                       F.col("resultado").alias("result"))


def view_haemoglobin(tb: Tables) -> DataFrame:
    """Haemoglobin rows (exam HB or Hemoglobina, parameter Hemoglobina or NULL)."""
    r = lab_rows(tb).filter(F.col("exam").isin("HB", "HEMOGLOBINA")
                            & (F.col("param").isNull() | (F.col("param") == "HEMOGLOBINA")))
    return _with_context(tb, r).select(*KEY, *CONTEXT, F.col("dataresultado").alias("test_date"),
                                       F.col("resultado").alias("result"))


def view_alt(tb: Tables) -> DataFrame:
    """ALT rows (parameter NULL) with patient context."""
    r = lab_rows(tb).filter(is_exam("ALT") & F.col("param").isNull())
    return _with_context(tb, r).select(*KEY, *CONTEXT, F.col("dataresultado").alias("test_date"),
                                       F.col("resultado").alias("result"))


def view_pcr(tb: Tables) -> DataFrame:
    """Infant PCR rows; the result is the parameter text."""
    r = lab_rows(tb).filter(is_exam("PCR"))
    return _with_context(tb, r).select(*KEY, *CONTEXT, F.col("dataresultado").alias("test_date"),
                                       F.col("param").alias("pcr_result"))


# Observation names of each measure, compared without case, accents or surrounding blanks.
MEASURES = {
    "weight": ["Peso", "Peso-Crianca"],
    "height": ["Altura", "Estatura", "ALTURA (CM)", "Altura da crianca", "Altura-Crianca"],
    "bmi": ["IMC"],
}


def measure_of(c: Column) -> Column:
    f = folded(c)
    out = None
    for measure, names in MEASURES.items():
        cond = f.isin(*[n.upper() for n in names])
        out = F.when(cond, measure) if out is None else out.when(cond, measure)
    return out


def view_anthropometry(tb: Tables) -> DataFrame:
    """Weight, height and recorded BMI observations with patient context."""
    r = tb.t_observacaopaciente.withColumn("measure", measure_of(F.col("codobservacao")))
    r = r.filter(F.col("measure").isNotNull())
    return _with_context(tb, r).select(*KEY, *CONTEXT, "measure", F.col("data").alias("obs_date"),
                                       F.col("valor").alias("value"))


def view_who_stage(tb: Tables) -> DataFrame:
    """WHO stage at every consultation with patient context."""
    stage = code("estadiooms")
    return _with_context(tb, tb.t_seguimento).select(
        *KEY, *CONTEXT, F.col("dataseguimento").alias("visit_date"),
        F.when(stage != "", stage).alias("stage"))


def view_visit(tb: Tables) -> DataFrame:
    """ALT, BMI and absolute CD4 aligned per record and date.

    The three measures are stacked and aggregated by (K, date), which replaces a
    three-way full join with an OR condition by one shuffle.
    """
    labs = lab_rows(tb).filter(F.col("dataresultado").isNotNull())
    is_alt = is_exam("ALT") & F.col("param").isNull()
    is_cd4 = is_exam("CD4") & (F.col("param") == "ABSOLUTO")
    alt_cd4 = labs.filter(is_alt | is_cd4).select(
        *KEY, F.col("dataresultado").alias("visit_date"),
        F.when(is_alt, F.lit("alt")).otherwise(F.lit("cd4")).alias("m"), F.col("resultado").alias("v"))
    bmi = (tb.t_observacaopaciente.filter(F.col("data").isNotNull())
           .filter(measure_of(F.col("codobservacao")) == "bmi")
           .select(*KEY, F.col("data").alias("visit_date"), F.lit("bmi").alias("m"),
                   F.col("valor").alias("v")))
    stacked = alt_cd4.unionByName(bmi)
    return stacked.groupBy(*KEY, "visit_date").agg(
        *[F.max(F.when(F.col("m") == m, F.col("v"))).alias(m) for m in ("alt", "bmi", "cd4")])


VIEWS = {
    "view_viral_load": view_viral_load,
    "view_cd4": view_cd4,
    "view_haemoglobin": view_haemoglobin,
    "view_alt": view_alt,
    "view_pcr": view_pcr,
    "view_anthropometry": view_anthropometry,
    "view_who_stage": view_who_stage,
    "view_visit": view_visit,
}


def register_views(spark: SparkSession, tb: Tables, as_of=SUMMARY_DATE) -> list[str]:
    """Register the summary and every analyst view as temporary views under fixed names."""
    patient_summary(tb, as_of).createOrReplaceTempView("patient_summary")
    for name, fn in VIEWS.items():
        fn(tb).createOrReplaceTempView(name)
    return ["patient_summary", *VIEWS]


# --------------------------------------------------------------- regimens

def last_regimen_by_year(tb: Tables, as_of=SUMMARY_DATE) -> DataFrame:
    """Records per year of last pickup and regimen of that pickup."""
    lp = last_pickups(tb, as_of).join(patient_records(tb).select(*KEY), KEY, "left_semi")
    return (lp.groupBy(F.year("last_pickup").alias("year"), code("last_regimen").alias("regimen"))
            .agg(F.expr("count(nid, accessfilepath)").alias("patients")))


def regimen_counts(tb: Tables, start="2019-10-01", end="2019-12-31",
                   summary: DataFrame | None = None) -> DataFrame:
    """Patients with a last pickup in the period by geography, age, regimen and last VL class."""
    s = summary if summary is not None else patient_summary(tb)
    lo, hi = F.lit(to_date_value(start)), F.lit(to_date_value(end))
    p = s.filter((F.col("last_pickup") >= lo) & (F.col("last_pickup") <= hi))
    age = years_between_boundaries(F.col("birth_date"), hi)
    return (p.groupBy(F.upper(F.trim("province")).alias("province"),
                      F.upper(F.trim("district")).alias("district"),
                      age_band_years(age).alias("age_band"), age_group(age).alias("age_group"),
                      code("last_regimen").alias("regimen"),
                      vl_suppression(F.col("last_vl")).alias("vl_class"))
            .agg(F.count_distinct("nid").alias("patients")))


def regimen_switch(tb: Tables, seen_from="2019-06-20", seen_to="2019-09-21",
                   look_from="2019-01-20", look_to="2019-06-19", as_of=SUMMARY_DATE) -> DataFrame:
    """Regimen change across the last three look-back pickups of records seen in a quarter."""
    lp = last_pickups(tb, as_of).join(patient_records(tb).select(*KEY), KEY, "left_semi")
    cohort = lp.filter(F.col("last_pickup").between(to_date_value(seen_from),
                                                    to_date_value(seen_to))).select(*KEY)
    t = tb.t_tarv.filter(F.col("datatarv").between(to_date_value(look_from), to_date_value(look_to)))
    top = top_k_per_key(t, KEY, [F.col("datatarv").desc(), F.col("dataproxima").desc_nulls_last(),
                                 code("codregime").desc_nulls_last(),
                                 F.col("idtarv").desc_nulls_last()], 3, distinct_ties=True)
    three = top.groupBy(*KEY).agg(
        F.count_distinct("rank").alias("n"),
        *[F.max(F.when(F.col("rank") == i, F.struct("codregime"))).alias(f"_{i}") for i in (1, 2, 3)])
    three = three.join(cohort, KEY, "left_semi").filter(F.col("n") >= 2)
    r1, r2, r3 = (F.col(f"_{i}.codregime") for i in (1, 2, 3))

    def norm(c: Column) -> Column:
        return F.upper(F.rtrim(c))

    changed = F.coalesce(norm(r1) != norm(r2), F.lit(False)) | \
        F.coalesce(norm(r2) != norm(r3), F.lit(False))
    return three.select(*KEY, r1.alias("regimen_1"), r2.alias("regimen_2"), r3.alias("regimen_3"),
                        F.when(changed, "changed_regime").otherwise("same_regime").alias("result"))
