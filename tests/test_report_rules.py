"""Cohort, laboratory and tracing reports on hand-built records, each rule met once and missed once.

All patients, dates and results below are made up for the test.
"""

import csv
import datetime as dt
import random
import tempfile
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow import jobs
from cohortflow.plans import labs, retention, treatment
from cohortflow.sources import sinks
from cohortflow.sources.tables import Tables
from helpers import write_tables


def day(text):
    return text and dt.date.fromisoformat(text)


def patient(nid, start="2015-01-10", source="src1", **kw):
    return {"nid": nid, "hdd": "H1", "accessfilepath": source, "dataabertura": start, "datainiciotarv": start, "sexo": "F",
            "datanasc": "1990-01-01"} | kw


def pickups(nid, *dates, source="src1"):
    return [{"idtarv": i, "nid": nid, "datatarv": d, "dataproxima": due, "dias": 30, "codregime": regimen, "accessfilepath": source}
            for i, (d, due, regimen) in enumerate((*x, None, None)[:3] for x in dates)]


def results(nid, exam, *rows, param=None, source="lab"):
    return [{"nid": nid, "codexame": exam, "codparametro": param, "dataresultado": d, "resultado": float(r), "accessfilepath": source}
            for d, r in rows]


ROWS = {
    "t_paciente": [
        *(patient(f"r{i}", "2018-01-10") for i in (1, 2, 5, 6, 7)), patient("r4", "2020-01-09"),
        patient("r3", "2018-01-10", datasaidatarv="2018-02-01", codestado="obitou "),
        patient("b1", "2017-01-10"), patient("b2", "2017-01-10"),
        patient("w", "2018-01-10"), patient("w", "2017-03-01", "src2"),
        *(patient(n) for n in ("a1", "a2", "a4", "m1", "s1", "s2", "s3", "v1", "v2", "v3", "y1", "f1", "f2", "f3", "f4", "c1", "l1", "g1", "g2")),
        patient("a3", datasaidatarv="2019-12-01", codestado="OBITO"), patient("v4", "2019-12-01"),
        patient("d1", datasaidatarv="2019-11-15", codestado="OBITO")],
    "t_tarv": [
        *pickups("r1", ("2018-01-10",), ("2018-02-12",)), *pickups("r2", ("2018-01-10",), ("2018-02-13",)), *pickups("r3", ("2018-01-10",)),
        *pickups("r4", ("2020-01-09",)), *pickups("r5", ("2018-01-09",)), *pickups("r6", ("2018-01-10",), ("2018-03-10",)),
        *pickups("r7", ("2018-01-10",), ("2018-03-09",)),
        *pickups("b1", ("2017-01-10", "2017-02-10"), ("2017-05-01", "2018-03-01"), ("2017-06-01", "2017-06-30")), *pickups("b2", ("2017-07-11",)),
        *pickups("w", ("2018-01-10",)), *pickups("w", ("2017-03-01",), source="src2"),
        *pickups("a1", ("2019-11-21", "2019-12-01")), *pickups("a2", ("2019-11-20", "2019-12-20")), *pickups("a3", ("2019-11-20", "2019-12-20")),
        *pickups("a4", ("2019-10-01", "2019-12-21")), *pickups("m1", ("2019-08-21", "2019-09-21")),
        *pickups("s1", ("2019-02-01", None, "tdf/3tc "), ("2019-03-01", None, "TDF/3TC"), ("2019-07-01",)),
        *pickups("s2", ("2019-02-01", None, "A"), ("2019-03-01", None, "B"), ("2019-07-01",)),
        *pickups("s3", ("2019-02-01", None, "A"), ("2019-07-01",)), *pickups("d1", ("2019-10-01", "2019-11-01"))],
    "t_seguimento": [{"nid": "d1", "dataseguimento": "2019-10-01", "dataproximaconsulta": "2019-12-20", "accessfilepath": "src1"}],
    "t_resultadoslaboratorio": [
        *results("w", "carga viral ", ("2018-05-01", 50), ("2019-01-10", 900), ("2019-01-10", 1200), ("2019-01-11", 7)),
        *results("w", "CD4", ("2018-03-01", 300), (None, 410)),
        *results("v1", "Carga Viral", ("2019-02-10", 999)), *results("v2", "Carga Viral", ("2019-02-09", 999)),
        *results("v3", "Carga Viral", ("2019-12-01", 1000), ("2020-02-11", 10)), *results("v4", "Carga Viral", ("2020-01-01", 10)),
        *results("y1", "Carga Viral", ("2018-12-21", 5000), ("2018-12-22", 10), ("2019-12-21", 20), ("2019-05-01", 1000)),
        *results("f1", "Carga Viral", ("2016-01-01", 1500), ("2016-04-01", 2000)), *results("f2", "Carga Viral", ("2016-01-01", 1500), ("2016-04-02", 2000)),
        *results("f3", "Carga Viral", ("2016-01-01", 1500), ("2016-02-01", 1000), ("2016-03-01", 1500)),
        *results("f4", "Carga Viral", ("2015-07-09", 1500), ("2015-08-01", 1500)),
        *results("c1", "CD4", ("2018-01-31", 300), ("2018-01-31", 349.5), ("2019-02-01", 500), param="absoluto")],
    "t_buscaactiva": [{"nid": "l1", "datacomecoufaltar": d, "codmotivoabandono": c, "accessfilepath": "src1"} for d, c in
                      [("2017-09-20", "OUTRO"), ("2017-09-21", " trabalho"), ("2019-09-20", None), ("2018-01-01", "unknown")]],
    "t_tratamentoseguimento": [{"nid": n, "codtratamento": "Isoniazida 300", "data": d, "accessfilepath": "src1"}
                               for n, d in [("g1", "2019-06-21"), ("g2", "2019-06-20")]],
}


@pytest.fixture(scope="module")
def root():
    return write_tables(Path(tempfile.mkdtemp(prefix="run-", dir="/tmp")) / "db", ROWS)


@pytest.mark.parametrize("report, columns, prefix, want", [
    ("retention_1m_cohort", "nid retained_status outcome", "r", [
        ("r1", "Retained", "Retained"), ("r2", "Not Retained", "LTFU"), ("r3", "Not Retained", "Dead"), ("r4", "Not Evaluated", "Not Evaluated"),
        ("r6", "Not Retained", "LTFU"), ("r7", "Not Retained", "LTFU")]),
    ("retention_3m_cohort", "nid outcome", "r", [
        ("r1", "LTFU"), ("r2", "LTFU"), ("r3", "Dead"), ("r4", "Not Evaluated"), ("r6", "Retained"), ("r7", "LTFU")]),
    ("retention_bulletin", "nid months last_pickup outcome", "b", [
        ("b1", 6, "2017-06-01", "Retained"), ("b1", 12, "2017-05-01", "Retained"), ("b1", 18, "2017-05-01", "LTFU")]),
    ("retention_with_labs", "accessfilepath vl_result vl_date cd4_result cd4_date", "w", [
        ("src1", 1200.0, "2019-01-10", 410.0, None), ("src2", None, None, 410.0, None)]),
    ("tx_curr_activity_30d", "nid outcome", "a", [("a1", "Active"), ("a2", "LTFU"), ("a3", "Dead"), ("a4", "Active")]),
    ("month_pair_dropouts", "nid status_1 status_2 pair_status months_on_art_1 months_on_art_2", "m", [
        ("m1", "Active", "Not Active", "Dropped Out", 56, 59)]),
    ("regimen_switch", "nid regimen_1 regimen_2 regimen_3 result", "s", [
        ("s1", "TDF/3TC", "tdf/3tc ", None, "same_regime"), ("s2", "B", "A", None, "changed_regime")]),
    ("tx_pvls", "nid vl_date vl_status", "v", [("v1", "2019-02-10", "SUPPRESSED")]),
    ("tx_pvls_any_result", "nid vl_status last_date", "y", [("y1", "NOT SUPPRESSED", "2019-05-01"), ("y1", "SUPPRESSED", "2019-12-21")]),
    ("vl_confirmed_failure", "nid first_date confirm_date first_result confirm_result", "f", [("f1", "2016-01-01", "2016-04-01", 1500.0, 2000.0)]),
    ("cd4_first_last", "nid first_date first_result last_result gap_months gap_days first_severity last_severity", "c", [
        ("c1", "2018-01-31", 349.5, 500.0, 13, 366, None, "Not significant")]),
    ("cd4_first_next", "nid cd4_1 date_2 cd4_2 gap_days days_from_start_1", "c", [("c1", 349.5, "2019-02-01", 500.0, 366, 1117)]),
    ("ltfu_reasons", "ltfu_date fiscal_year quarter reason", "l", [
        ("2017-09-21", 2018, 1, "Work"), ("2018-01-01", 2018, 2, None), ("2019-09-20", 2019, 4, "No reason Specified")]),
    ("clinical_flags_6mdd", "nid isoniazid in_group", "g", [("g1", 1, None), ("g2", 0, None)]),
])
def test_each_rule_met_and_missed(spark, root, report, columns, prefix, want):
    got = getattr(jobs, report)(spark, root).filter(F.col("nid").startswith(prefix)).select(*columns.split()).collect()
    text = [tuple(str(v) if isinstance(v, dt.date) else v for v in r) for r in got]
    assert sorted(text, key=repr) == sorted(want, key=repr)


def test_a_later_result_hides_an_earlier_one_unless_cut_off(spark, root):
    got = labs.tx_pvls(Tables(spark, root), cutoff_first=True).filter("nid like 'v%'").select("nid", "vl_status").collect()
    assert sorted(map(tuple, got)) == [("v1", "SUPPRESSED"), ("v3", "NOT SUPPRESSED")]


@pytest.mark.parametrize("strict, want", [(False, ("Active", "Active")), (True, ("Not Active", "Dead"))])
def test_appointments_after_a_death(spark, root, strict, want):
    got = treatment.tx_curr_status(Tables(spark, root), strict_exit=strict).filter("nid = 'd1'").select("status", "outcome").first()
    assert tuple(got) == want


def test_provinces_and_time_on_treatment(spark, scratch):
    facilities = [{"hdd": h, "accessfilepath": "src1", "provincia": p, "designacao": n} for h, p, n in [("H1", "Gaza", "Um"), ("H2", "gazá ", "Dois")]]
    rows = {"t_hdd": facilities, "t_paciente": [patient("p", "2014-05-01"), patient("q", "2013-05-01", hdd="H2")],
            "t_tarv": [*pickups("p", ("2019-09-01", "2020-01-01")), *pickups("q", ("2019-01-01", "2019-02-01"))]}
    db = write_tables(scratch / "db", rows)
    provinces = jobs.active_by_province(spark, db).collect()
    assert sorted(map(tuple, provinces)) == [(day(d), "GAZA", 1, 2, 1) for d in ("2019-09-21", "2019-12-21")]
    bands = jobs.status_by_time_on_art(spark, db).select("years_on_art", "outcome", "time_on_art", "patients").collect()
    assert sorted(map(tuple, bands)) == [(5, "Active", None, 1), (6, "LTFU", "GT_5_Years_ART", 1)]


def test_last_result_for_a_number_that_many_records_share(spark, scratch):
    """Records and results of one number are lined up, not paired."""
    rnd = random.Random(1)
    dates = [str(dt.date(2017, 1, 1) + dt.timedelta(days=i)) for i in range(900)]
    tests = [(rnd.choice(dates), rnd.randint(1, 9)) for _ in range(300)]
    starts = {f"src{i}": rnd.choice(dates[:500]) for i in range(300)}
    rows = {"t_paciente": [patient("n", d, s) for s, d in starts.items()], "t_tarv": [r for s, d in starts.items() for r in pickups("n", (d,), source=s)],
            "t_resultadoslaboratorio": results("n", "Carga Viral", *tests)}
    got = retention.retention_with_labs(Tables(spark, write_tables(scratch / "db", rows)))
    joins = [line for line in got._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [nid" in line and "accessfilepath" not in line]
    assert not joins
    for r in got.collect():
        start = day(starts[r["accessfilepath"]])
        end = str(start.replace(year=start.year + 1))
        assert (str(r["vl_date"]), r["vl_result"]) == max(t for t in tests if t[0] <= end)


def test_distribution_against_sorted_values(spark):
    rnd = np.random.default_rng(5)
    groups = {1: np.round(np.exp(rnd.normal(6, 3, 2000)), 1), 2: rnd.integers(-50, 50, 400).astype(float), 3: np.array([7.5]), 4: np.array([2.0, 2.0]),
              5: np.concatenate([1000 + rnd.random(500), [1e12, -1e12, 0.0]])}
    rows = [(g, float(x)) for g, xs in groups.items() for x in xs] + [(1, None), (None, 5.0)]
    got = {r["g"]: r for r in labs.summarize_detail(spark.createDataFrame(rows, "g int, x double"), "g", "x").collect()}
    assert got.keys() == groups.keys()
    for g, xs in groups.items():
        x, n, r = np.sort(xs), len(xs), got[g]
        assert r["n"] == n and r["mean"] == pytest.approx(x.mean())
        for p in labs.PERCENTILES:
            k = n * p // 100
            assert r[f"p{p}"] == ((x[k - 1] + x[k]) / 2 if n * p % 100 == 0 else x[k]), (g, p)
        for i in range(1, 5):
            assert (r[f"smallest_{i}"], r[f"largest_{i}"]) == ((x[i - 1], x[n - i]) if i <= n else (None, None))
        off = x - x.mean()
        if off.any():
            assert r["variance"] == pytest.approx(x.var(ddof=1)) and r["sd"] == pytest.approx(x.std(ddof=1))
            assert r["skewness"] == pytest.approx((off ** 3).mean() / (off ** 2).mean() ** 1.5)
            assert r["kurtosis"] == pytest.approx((off ** 4).mean() / (off ** 2).mean() ** 2)
        else:
            assert r["skewness"] is None and r["kurtosis"] is None


def test_large_report_is_in_order_across_files(spark, scratch):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k"), F.date_add(F.lit(day("2020-01-30")), F.col("id").cast("int") % 3).alias("d"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.sink_report(rows, str(scratch / "report"), [F.desc("k")], us_dates=True)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = sorted((scratch / "report").glob("part-*"))
    read = [row for f in files for row in csv.DictReader(f.open())]
    assert len(files) > 1 and [int(r["k"]) for r in read] == list(range(4999, -1, -1))
    assert {r["d"] for r in read} == {"01/30/2020", "01/31/2020", "02/01/2020"}
