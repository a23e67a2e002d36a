"""Programme reports on hand-built records, with each rule met once and missed once.

All patients, facilities and dates below are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortflow import jobs
from cohortflow.plans import labs, programme
from cohortflow.sources.tables import Tables
from helpers import write_tables


def patient(nid, hdd="H1", source="src1", **kw):
    return {"nid": nid, "hdd": hdd, "accessfilepath": source, "dataabertura": "2015-01-01", "datainiciotarv": "2015-01-10",
            "sexo": "F", "datanasc": "1990-01-01"} | kw


def pickup(nid, day, due, source="src1", dias=30):
    return {"idtarv": 1, "nid": nid, "datatarv": day, "dataproxima": due, "dias": dias, "accessfilepath": source}


def visit(nid, day, due, source="src1"):
    return {"nid": nid, "dataseguimento": day, "dataproximaconsulta": due, "accessfilepath": source}


def tables(spark, scratch, **rows):
    return Tables(spark, write_tables(scratch / "db", rows))


def day(text):
    return dt.date.fromisoformat(text)


def test_episodes_break_after_the_grace_period(spark, scratch):
    tb = tables(spark, scratch, t_tarv=[
        pickup("a", "2019-01-01", "2019-01-31"), pickup("a", "2019-01-01", "2019-01-20"),
        pickup("a", "2019-02-28", None),          # 28 days late: the episode goes on, and lasts 30 days
        pickup("a", "2019-04-28", "2019-11-23"),  # 29 days after 30 March: a new one, ongoing at 28 days
        pickup("a", "2019-12-22", "2020-01-22"),  # after the evaluation date
        pickup("b", "2019-10-01", "2019-11-22")])
    got = [tuple(r)[0:1] + tuple(r)[2:] for r in programme.treatment_episodes(tb).orderBy("nid", "episode").collect()]
    assert got == [
        ("a", 1, day("2019-01-01"), day("2019-02-28"), 2, day("2019-03-30"), "returned", 29),
        ("a", 2, day("2019-04-28"), day("2019-04-28"), 1, day("2019-11-23"), "ongoing", None),
        ("b", 1, day("2019-10-01"), day("2019-10-01"), 1, day("2019-11-22"), "interrupted", None)]


def test_active_with_exit_tells_visits_from_appointments(spark, scratch):
    gone = {"codestado": "obitou ", "datasaidatarv": "2019-12-01"}
    tb = tables(spark, scratch, t_paciente=[patient("seen", **gone), patient("due", **gone), patient("none")],
                t_tarv=[pickup("seen", "2019-12-02", "2020-01-02"), pickup("due", "2019-12-01", "2020-01-02"),
                        pickup("none", "2019-12-02", "2020-01-02")],
                t_seguimento=[visit("due", "2019-11-30", "2020-02-01")])
    got = {r["nid"]: (r["exit_label"], r["last_visit"], r["next_appointment"], r["seen_after_exit"])
           for r in programme.active_with_exit(tb).collect()}
    assert got == {"seen": ("Dead", day("2019-12-02"), day("2020-01-02"), 1),
                   "due": ("Dead", day("2019-12-01"), day("2020-02-01"), 0)}


def test_lost_patients_found_at_another_facility(spark, scratch):
    tb = tables(spark, scratch, t_paciente=[
        patient("moved"), patient("moved", "H2", "src2", sexo="f "), patient("moved", "H3", "src3", datanasc="1991-01-01"),
        patient("lost"), patient("lost", "H1", "src2")],
        t_tarv=[pickup("moved", "2019-01-01", "2019-02-01"), pickup("moved", "2019-12-01", "2020-01-01", "src2"),
                pickup("moved", "2019-03-01", "2020-01-01", "src3"), pickup("lost", "2019-01-01", "2019-02-01"),
                pickup("lost", "2019-12-01", "2020-01-01", "src2")])
    got = {r["nid"]: (r["last_seen"], r["found_date"], r["found_hdd"], r["corrected_outcome"])
           for r in programme.ltfu_found_elsewhere(tb).filter(F.col("accessfilepath") == "src1").collect()}
    assert got == {"moved": (day("2019-01-01"), day("2019-12-01"), "H2", "Transferred Out"),
                   "lost": (day("2019-01-01"), None, None, "LTFU")}


def test_visits_are_matched_to_people_without_sorting_them_all(spark, data_dir):
    plan = programme.ltfu_found_elsewhere(Tables(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [nid" in plan


def test_time_to_treatment_counts_each_record_once(spark, scratch):
    starts = ["2016-01-05", "2016-01-15", "2016-01-01", None, "2016-01-06"]
    tb = tables(spark, scratch, t_paciente=[patient(str(i), datadiagnostico="2016-01-05", datainiciotarv=s) for i, s in enumerate(starts)]
                + [patient("old", datadiagnostico="2015-09-30")],
                t_hdd=[{"hdd": "H1", "accessfilepath": "src1", "provincia": p, "distrito": d} for p, d in (("Sul ", "A"), ("SUL", "B"))])
    assert [tuple(r) for r in programme.time_to_treatment(tb).collect()] == [
        ("SUL", None, day("2016-01-01"), 5, 3, 1, 1, 1, 1.0)]


def test_quarterly_report_balances_at_every_level(spark, data_dir, scratch):
    report = jobs.quarterly_programme_report(spark, f"{data_dir}/odd").cache()
    programme.check_equal_totals(report)
    assert report.filter("active_start - died - transferred - lost + started + returned <> active_end").count() == 0
    assert report.filter("level = 'nation'").count() == 1
    with pytest.raises(ValueError):
        programme.check_equal_totals(report.filter("level <> 'facility' or active_end > 1"))


def test_wide_matrices_keep_every_visit(spark, scratch):
    result = {"nid": "a", "accessfilepath": "src1", "codexame": "cd4 ", "codparametro": "ABSOLUTO"}
    tb = tables(spark, scratch, t_resultadoslaboratorio=[
        result | {"dataresultado": "2019-03-01", "resultado": 349.5}, result | {"dataresultado": "2019-01-01", "resultado": 100.0},
        result | {"dataresultado": "2019-01-01", "resultado": 600.0}, result | {"resultado": 5.0},
        result | {"nid": "b", "dataresultado": "2019-02-01"}])
    wide = labs.cd4_matrix_wide(tb)
    assert {r["nid"]: tuple(r)[1:] for r in wide.collect()} == {
        "a": ([day("2019-01-01"), day("2019-03-01")], [600.0, 349.5], ["Severe", None]), "b": ([day("2019-02-01")], [None], [None])}
    spread = labs.spread_lists(wide, {"test_dates": "date", "results": "cd4"})
    assert spread.columns == ["nid", "date_1", "cd4_1", "date_2", "cd4_2"]
    assert [tuple(r) for r in spread.filter("nid = 'b'").collect()] == [("b", day("2019-02-01"), None, None, None)]
