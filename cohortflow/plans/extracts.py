"""Programme extracts: tracing reasons, start-year lists and one province's evaluation data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.codes import code, dispensing_class, folded, lookup, sex
from cohortflow.functions.dates import (days_between, fiscal_quarter, fiscal_year,
                                        months_between_boundaries, to_date_value,
                                        years_between_boundaries)
from cohortflow.plans.facilities import facility_rows_in_province
from cohortflow.plans.status import patient_records
from cohortflow.sources.tables import KEY, Tables

# Reasons recorded when tracing a missing patient, and their report labels.
LTFU_REASONS = {
    "DISTANCIA/DINHEIRO TRANSPORTE": "Distance/Transportation Cost",
    "ESTA ACAMADO EM CASA": "Bedridden at Home",
    "PROBLEMAS FAMILIARES": "Family Issues",
    "INSATISFACCAO COM SERVICO NO HDD": "Unsatisfied with HF Services",
    "DESMOTIVACAO": "No Motivation",
    "TRATAMENTO TRADICIONAL": "Taking Traditional Medication",
    "ESQUECEU A DATA": "Forgot the Date",
    "PROBLEMAS DE ALIMENTACAO": "Lack of Food",
    "EFEITOS SECUNDARIOS ARV": "Side Effects of ARVs",
    "TRABALHO": "Work",
    "OUTRO": "Other",
    "VIAJOU": "Travel",
}
NO_REASON = "No reason Specified"

EVALUATION_PROVINCE = "MONTEZIA"
EVALUATION_SINCE = "2015-10-01"


def ltfu_reasons(tb: Tables, start="2017-09-21", end="2019-09-20") -> DataFrame:
    """Tracing records in the period with translated reason, age, months on ART and fiscal quarter."""
    b = tb.t_buscaactiva.filter(F.col("datacomecoufaltar").between(to_date_value(start),
                                                                   to_date_value(end)))
    j = b.join(patient_records(tb), KEY, "inner")
    d = F.col("datacomecoufaltar")
    return j.select(
        *KEY, "hdd", sex("sexo").alias("sex"),
        years_between_boundaries(F.col("datanasc"), d).alias("age"),
        F.col("datainiciotarv").alias("art_start"),
        months_between_boundaries(F.col("datainiciotarv"), d).alias("months_on_art"),
        d.alias("ltfu_date"), F.year(d).alias("ltfu_year"), fiscal_year(d).alias("fiscal_year"),
        fiscal_quarter(d).alias("quarter"),
        lookup(code("codmotivoabandono"), LTFU_REASONS, NO_REASON).alias("reason"),
        F.col("codreferencia").alias("note"))


def patients_by_start_year(tb: Tables, min_year: int = 2015) -> DataFrame:
    """Distinct patient records with province and ART start year (a list, not a count)."""
    p = tb.t_paciente.filter(F.year("datainiciotarv") >= min_year)
    h = tb.t_hdd.select("hdd", "accessfilepath", F.trim("provincia").alias("province"))
    return (p.join(h, ["hdd", "accessfilepath"], "inner")
            .select(*KEY, "province", F.year("datainiciotarv").alias("start_year")).distinct())


def support_group_extract(tb: Tables, province=EVALUATION_PROVINCE, since=EVALUATION_SINCE) -> DataFrame:
    """Support groups of one province created since a date, per matching facility row."""
    g = tb.t_gaac.filter(F.col("datainicio") >= F.lit(to_date_value(since)))
    h = facility_rows_in_province(tb, province)
    return (g.join(h, ["hdd", "accessfilepath"], "inner")
            .select("numgaac", "hdd", F.trim("designacao").alias("facility"),
                    F.trim("distrito").alias("district"), F.col("datainicio").alias("created"),
                    F.col("datadesintegracao").alias("dissolved"), F.col("afinidade").alias("affinity"))
            .distinct())


def test_and_start_extract(tb: Tables, province=EVALUATION_PROVINCE, since=EVALUATION_SINCE) -> DataFrame:
    """Diagnosis and ART start per patient in one province, with days from test to treatment."""
    p = tb.t_paciente.filter(F.col("datadiagnostico") >= F.lit(to_date_value(since)))
    h = facility_rows_in_province(tb, province)
    return (p.join(h, ["hdd", "accessfilepath"], "inner")
            .select(*KEY, sex("sexo").alias("sex"), F.col("idade").alias("age"),
                    F.col("datanasc").alias("birth_date"), F.col("datadiagnostico").alias("diagnosis"),
                    F.col("datainiciotarv").alias("art_start"), F.trim("designacao").alias("facility"),
                    days_between(F.col("datadiagnostico"), F.col("datainiciotarv")).alias("days_to_start"))
            .distinct())


def dispensing_counts(tb: Tables, province=EVALUATION_PROVINCE, since=EVALUATION_SINCE) -> DataFrame:
    """Monthly pickups per district and dispensing class in one province.

    A pickup is a distinct (date, days, source, nid); it counts in every district
    listed for its source file.  The district list is small and grows with the
    number of facilities, not with pickups, so Spark's size check broadcasts it.
    """
    t = (tb.t_tarv.filter(F.col("datatarv") >= F.lit(to_date_value(since)))
         .select("datatarv", "dias", "accessfilepath", "nid").distinct())
    d = (facility_rows_in_province(tb, province)
         .select("accessfilepath", folded("distrito").alias("district")).distinct())
    j = t.join(d, "accessfilepath", "inner")
    return (j.groupBy("district", F.year("datatarv").alias("year"), F.month("datatarv").alias("month"),
                      dispensing_class(F.col("dias")).alias("class"))
            .agg(F.count_distinct("datatarv").alias("pickup_ct"),
                 F.count(F.lit(1)).alias("pickups"),
                 F.count_distinct("nid").alias("patients")))
