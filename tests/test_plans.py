"""Plan checks: every batch job stays JVM-side, without Cartesian products or global windows."""

import re

import pytest

from cohortflow import jobs

BATCH_JOBS = [n for n in dir(jobs) if not n.startswith(("_", "write_", "run_", "register_"))
              and callable(getattr(jobs, n)) and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__
              and n not in ("overdue_pickup_stream", "daily_dispensing_stream", "status_history_upsert",
                            "patient_identity_linkage", "work_folder")]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_plan_is_native(spark, data_dir, name):
    df = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, (name, op)
    for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert m.group(1).strip(), (name, "window without partition keys")


# Reports whose facts from one event table come from a single pass over it.
ONE_PASS = {
    "patient_summary": ["t_tarv", "t_seguimento", "t_resultadoslaboratorio", "t_paciente"],
    "eligible_3mdd_active_counts": ["t_tarv", "t_seguimento", "t_resultadoslaboratorio", "t_paciente"],
    "facility_counts_reconcile": ["t_tarv", "t_resultadoslaboratorio", "t_paciente"],
    "retention_bulletin": ["t_tarv", "t_seguimento", "t_paciente"],
    "retention_with_labs": ["t_tarv", "t_seguimento", "t_resultadoslaboratorio", "t_paciente"],
    "eligible_6mdd": ["t_paciente", "t_resultadoslaboratorio"],
    "vl_history": ["t_resultadoslaboratorio"],
    "view_visit": ["t_resultadoslaboratorio"],
}


@pytest.mark.parametrize("name", sorted(ONE_PASS))
def test_event_tables_read_once(spark, data_dir, name):
    df = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))
    df._jdf.collectAsList()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = re.findall(r"FileScan parquet .*?/(\w+)\.parquet", plan)
    for table in ONE_PASS[name]:
        assert scans.count(table) == 1, (name, table, scans)
