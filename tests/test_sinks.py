"""Persistent steps: replace, resume, merge by key, quarantine and export; reruns change nothing."""

import pytest
from pyspark.sql import functions as F

from cohortflow import jobs
from cohortflow.sources import sinks, snapshot
from cohortflow.sources.tables import SCHEMAS
from helpers import rows_of, write_tables


def test_series_writer_resumes_missing_dates(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    out = str(scratch / "series")
    first = jobs.write_monthly_series(spark, root, out, ["2018-06-21", "2018-07-21"])
    assert first == ["2018-06-21", "2018-07-21"]
    before = rows_of(spark.read.parquet(out).filter("eval_date = '2018-06-21'"))
    rest = jobs.write_monthly_series(spark, root, out, ["2018-06-21", "2018-07-21", "2018-08-21"])
    assert rest == ["2018-08-21"]
    after = rows_of(spark.read.parquet(out).filter("eval_date = '2018-06-21'"))
    assert before == after
    assert jobs.write_monthly_series(spark, root, out, ["2018-06-21", "2018-08-21"]) == []
    n_pat = jobs.tx_curr_status(spark, root).count()
    assert spark.read.parquet(out).count() == 3 * n_pat


def test_history_merge_keeps_one_row_per_key(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    path = str(scratch / "history")
    for e in ("2019-09-21", "2019-12-21", "2019-12-21"):
        jobs.run_status_history(spark, root, path, e)
    h = spark.read.parquet(path)
    n = jobs.tx_curr_status(spark, root).count()
    assert h.count() == 2 * n
    assert h.groupBy("nid", "accessfilepath", "eval_date").count().filter("count > 1").count() == 0


def test_status_table_replaces_same_date(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    out = str(scratch / "status")
    jobs.write_tx_curr_status(spark, root, out, "2019-12-21")
    jobs.write_tx_curr_status(spark, root, out, "2019-09-21")
    jobs.write_tx_curr_status(spark, root, out, "2019-12-21")
    n = jobs.tx_curr_status(spark, root).count()
    assert spark.read.parquet(out).count() == 2 * n


def test_retention_table_keeps_parameters(spark, data_dir, scratch):
    out = str(scratch / "ret")
    jobs.write_retention_cohort(spark, str(data_dir / "sf0.001"), out, 12, "2020-02-10")
    r = spark.read.parquet(out).select("months", "run_date").distinct().collect()
    assert [(x["months"], x["run_date"]) for x in r] == [(12, "2020-02-10")]


def test_snapshot_load_round_trip(spark, data_dir, scratch):
    root = str(data_dir / "odd")
    out = str(scratch / "snap")
    counts = {r["table_name"]: r for r in jobs.run_load_snapshot(spark, root, out).collect()}
    for name in SCHEMAS:
        c = counts[name]
        raw = spark.read.parquet(f"{root}/{name}.parquet").count()
        assert c["rows_read"] == raw == c["rows_loaded"] + c["rows_quarantined"]
        loaded = snapshot.scan_snapshot(spark, out, name, "2020-03-20").count()
        assert loaded == c["rows_loaded"]
    q = spark.read.parquet(f"{out}/_quarantine")
    assert q.count() == sum(c["rows_quarantined"] for c in counts.values())
    typed = spark.read.parquet(f"{out}/t_tarv")
    assert dict(typed.dtypes)["datatarv"] == "date"
    jobs.run_load_snapshot(spark, root, out)
    assert snapshot.scan_snapshot(spark, out, "t_tarv", "2020-03-20").count() == counts["t_tarv"]["rows_loaded"]


def test_snapshot_rejects_changed_schema(spark, scratch):
    root = write_tables(scratch / "db", {})
    import pyarrow as pa
    import pyarrow.parquet as pq
    pq.write_table(pa.table({"nid": ["1"], "extra": [1]}), f"{root}/t_adulto.parquet")
    with pytest.raises(snapshot.SchemaMismatch):
        snapshot.load_snapshot(spark, root, str(scratch / "out"))


def test_lab_cleaning_partitions_rows(spark, data_dir, scratch):
    root = str(data_dir / "odd")
    out, qpath = str(scratch / "clean"), str(scratch / "quarantine")
    jobs.write_clean_lab_results(spark, root, out, qpath)
    total = spark.read.parquet(f"{root}/t_resultadoslaboratorio.parquet").count()
    kept, dropped = spark.read.parquet(out), spark.read.parquet(qpath)
    assert kept.count() + dropped.count() == total
    assert kept.filter("below_detection = 1 and result <> 0").count() == 0
    assert kept.filter("test_date is null").count() == 0


def test_enrolment_reports_from_delimited_extracts(spark, data_dir, scratch):
    root = str(data_dir / "sf0.01")
    ex = spark.read.parquet(f"{root}/mdd_enrolment_extract.parquet")
    half = ex.columns[: len(ex.columns) - 1]
    p1, p2 = str(scratch / "ex1"), str(scratch / "ex2")
    ex.write.option("header", True).csv(p1)
    ex.select(*reversed(half)).limit(5).write.option("header", True).csv(p2)
    out = str(scratch / "enrol")
    jobs.run_enrolment_reports(spark, [p1, p2], root, out)
    rep = spark.read.option("header", True).csv(f"{out}/enrolled_by_facility_csv")
    assert set(rep.columns) == {"facility", "enrolled_3m", "enrolled_6m", "rows"}
    direct = jobs.enrolled_by_facility(spark, root)
    assert rep.count() >= direct.count() - 5
    merged = spark.read.option("header", True).csv(f"{out}/eligible_vs_enrolled_csv")
    assert set(merged.select("origin").distinct().toPandas()["origin"]) <= {"both", "eligible_only", "enrolled_only"}


def test_views_registered_for_sql(spark, data_dir):
    names = jobs.register_views(spark, str(data_dir / "sf0.001"))
    for n in names:
        assert spark.sql(f"SELECT count(*) AS c FROM {n}").first()["c"] >= 0
    assert spark.table("patient_summary").select(F.count_distinct("nid", "accessfilepath")).first()[0] == \
        spark.table("patient_summary").count()


@pytest.mark.parametrize("kind,months", [("one_month", 1), ("three_month", 3), ("months", 6)])
def test_retention_variants_keep_parameters(spark, data_dir, scratch, kind, months):
    out = str(scratch / kind)
    jobs.write_retention_cohort(spark, str(data_dir / "sf0.001"), out, months, "2020-02-10", kind)
    r = spark.read.parquet(out).select("months", "run_date").distinct().collect()
    assert [(x["months"], x["run_date"]) for x in r] == [(months, "2020-02-10")]
    jobs.write_retention_cohort(spark, str(data_dir / "sf0.001"), out, months, "2020-02-10", kind)
    assert spark.read.parquet(out).count() == spark.read.parquet(out).distinct().count()
