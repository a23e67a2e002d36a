"""Properties over the shared tables: multi-date plans equal single-date plans, flows balance,
order statistics and linkage match brute force, streams equal batches, approximations stay in bounds."""

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow import jobs
from cohortflow.operators.relational import merge_one_to_one
from cohortflow.plans import approx, labs, linkage, treatment
from cohortflow.sources.tables import Tables
from helpers import rows_of


@pytest.fixture(scope="module")
def tb(spark, data_dir):
    return Tables(spark, str(data_dir / "sf0.01"))


@pytest.mark.parametrize("dates", [treatment.SERIES_DATES[:1], treatment.SERIES_DATES[::6], treatment.SERIES_DATES[3:7],
                                   treatment.SERIES_DATES])
def test_series_equals_single_dates(tb, dates):
    series = treatment.tx_curr_monthly_series(tb, dates).cache()
    assert series.select("eval_date").distinct().count() == len(dates)
    for d in dates[:: max(1, len(dates) // 4)]:
        one = treatment.tx_curr_scheduled_30(tb, d)
        got = series.filter(F.col("eval_date") == F.lit(dt.date.fromisoformat(d))).drop("eval_date")
        assert rows_of(got) == rows_of(one), d


def test_status_at_dates_equals_single_date(tb):
    multi = treatment.tx_curr_status_at_dates(tb, ["2019-09-21", "2019-12-21"])
    one = treatment.tx_curr_status(tb, "2019-09-21")
    got = multi.filter(F.col("eval_date") == F.lit(dt.date(2019, 9, 21))).drop("eval_date")
    assert rows_of(got) == rows_of(one)


def test_province_counts_add_up(tb):
    total = treatment.tx_curr_status(tb).count()
    by = treatment.tx_curr_by_province(tb).agg(F.sum("patients")).first()[0]
    assert by == total


def test_aging_flows_balance(tb):
    t1, t2 = dt.date(2019, 9, 21), dt.date(2019, 12, 21)
    snap = treatment._one_per_nid(treatment.aging_snapshot_at_dates(tb, [t1, t2]))
    act = (snap.filter(F.col("status") == "Active").groupBy("eval_date", "sex", "age_band").count())
    start = {(r["sex"], r["age_band"]): r["count"] for r in act.filter(F.col("eval_date") == t1).collect()}
    end = {(r["sex"], r["age_band"]): r["count"] for r in act.filter(F.col("eval_date") == t2).collect()}
    flows = treatment.aging_flows(tb).collect()
    bal = Counter(start)
    sign = {"aged_out": -1, "died": -1, "lost": -1, "transferred": -1, "other": -1,
            "aged_in": 1, "new": 1, "returned": 1, "stayed": 0}
    for r in flows:
        bal[(r["sex"], r["age_band"])] += sign[r["flow"]] * r["nids"]
    assert {k: v for k, v in bal.items() if v} == {k: v for k, v in end.items() if v}


def test_summary_statistics_match_numpy(spark):
    # made-up values for the test, with repeats and two groups
    vals = {2018: [5.0, 1.0, 3.0, 3.0, 40.0, 7.0, 2.0, 9.0, 11.0, 3.0],
            2019: [100.0, 250.0, 50.0]}
    df = spark.createDataFrame([(g, x) for g, xs in vals.items() for x in xs], "year int, x double")
    out = {r["year"]: r for r in labs.summarize_detail(df, "year", "x").collect()}
    for g, xs in vals.items():
        a = np.sort(np.array(xs))
        n = len(a)
        r = out[g]
        assert r["n"] == n and r["mean"] == pytest.approx(a.mean())
        assert r["sd"] == pytest.approx(a.std(ddof=1))
        m2 = ((a - a.mean()) ** 2).mean()
        assert r["skewness"] == pytest.approx(((a - a.mean()) ** 3).mean() / m2 ** 1.5)
        assert r["kurtosis"] == pytest.approx(((a - a.mean()) ** 4).mean() / m2 ** 2)
        for p in labs.PERCENTILES:
            h = n * p / 100
            want = (a[int(h) - 1] + a[int(h)]) / 2 if h == int(h) else a[int(np.ceil(h)) - 1]
            assert r[f"p{p}"] == pytest.approx(want), (g, p)
        for i in range(1, 5):
            assert r[f"smallest_{i}"] == (a[i - 1] if i <= n else None)
            assert r[f"largest_{i}"] == (a[n - i] if i <= n else None)


def test_linkage_matches_union_find(spark, data_dir):
    tbl = Tables(spark, str(data_dir / "sf0.01"))
    got = {(r["nid"], r["accessfilepath"]): (r["person_id"], r["group_size"])
           for r in linkage.patient_identity_linkage(tbl).collect()}
    rows = tbl.t_paciente.collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for r in rows:
        node = f"{r['nid']}|{r['accessfilepath']}"
        find(node)
        keys = [("N", r["nid"].strip())]
        sx = (r["sexo"] or "").strip().upper() or None
        if r["hdd"] is not None and r["datanasc"] and sx and r["datainiciotarv"]:
            keys.append(("A", r["hdd"], r["datanasc"], sx, r["datainiciotarv"]))
        for k in keys:
            if k in first:
                union(first[k], node)
            else:
                first[k] = node
    sizes = Counter(find(n) for n in parent)
    want = {tuple(n.split("|", 1)): (find(n), sizes[find(n)]) for n in parent}
    assert got == want


def test_merge_rejects_duplicate_keys(spark):
    left = spark.createDataFrame([("A", 1), ("A", 2)], "facility string, n int")
    right = spark.createDataFrame([("A", 3)], "facility string, m int")
    with pytest.raises(Exception, match="duplicate facility"):
        merge_one_to_one(left, right, "facility").collect()
    ok = merge_one_to_one(left.limit(1), right, "facility").collect()
    assert ok[0]["origin"] == "both"


def test_delay_quantiles_within_rank_bounds(tb):
    d = approx.pickup_delays(tb).join(
        treatment.st.patient_records(tb).select("nid", "accessfilepath", "hdd"), ["nid", "accessfilepath"])
    exact = {}
    for r in d.select("hdd", "delay").collect():
        exact.setdefault(r["hdd"], []).append(r["delay"])
    for r in approx.approx_pickup_delay_quantiles(tb).collect():
        xs = sorted(exact[r["hdd"]])
        n = len(xs)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(1 for x in xs if x < r[col])
            hi = sum(1 for x in xs if x <= r[col])
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_streams_equal_batch(spark, data_dir):
    root = str(data_dir / "sf0.001")
    from cohortflow.streaming import pickups as sp
    tbl = Tables(spark, root)
    streamed = jobs.overdue_pickup_stream(spark, root)
    batch = sp.overdue_view(sp.latest_pickup_state(tbl.t_tarv, "2019-12-21"), "2019-12-21")
    assert rows_of(streamed) == rows_of(batch)
    daily = jobs.daily_dispensing_stream(spark, root)
    t = tbl.t_tarv.dropDuplicates(["accessfilepath", "idtarv"])
    from cohortflow.functions.codes import dispensing_class
    want = (t.groupBy("accessfilepath", F.col("datatarv").alias("day"),
                      dispensing_class(F.col("dias")).alias("class"))
            .agg(F.count(F.lit(1)).alias("pickups"), F.count_distinct("nid").alias("patients")))
    assert rows_of(daily) == rows_of(want, daily.columns)
    again = jobs.daily_dispensing_stream(spark, root)
    assert rows_of(again) == rows_of(daily)


def test_combined_matrix_matches_long_form(tb):
    long = treatment.activity_matrices(tb)
    wide = treatment.activity_matrix_combined(tb)
    assert len(wide.columns) == 2 + 6 * 13
    assert wide.count() == long.select("nid", "accessfilepath").distinct().count()
    s_long = long.agg(F.sum("pickup")).first()[0]
    s_wide = wide.select(sum(F.col(f"pickup_{i}") for i in range(1, 14)).alias("s")).agg(F.sum("s")).first()[0]
    assert s_long == s_wide


KEYED = {
    "tx_curr_status": ["nid", "accessfilepath"], "patient_timeline": ["nid", "accessfilepath"],
    "tx_curr_by_province": ["province", "outcome"], "status_tallies": ["outcome", "sex", "age_band"],
    "revised_art_start": ["nid", "accessfilepath"], "tx_curr_scheduled_30": ["nid", "accessfilepath"],
    "tx_curr_activity_30d": ["nid", "accessfilepath"], "visit_day_offsets": ["nid", "accessfilepath"],
    "aging_snapshot": ["nid", "accessfilepath"], "aging_flows": ["sex", "age_band", "flow"],
    "month_pair_dropouts": ["nid", "hdd"], "tx_curr_monthly_series": ["nid", "accessfilepath", "eval_date"],
    "activity_matrices": ["nid", "accessfilepath", "period"],
    "retention_12m_cohort": ["nid", "accessfilepath"], "retention_bulletin": ["nid", "accessfilepath", "months"],
    "retention_with_labs": ["nid", "accessfilepath"], "retention_base_extract": ["nid", "accessfilepath"],
    "retention_by_facility_year": ["hdd", "fiscal_year"], "cd4_first_last": ["nid"], "cd4_first_next": ["nid"],
    "cd4_matrix": ["nid", "visit_rank"], "tx_pvls": ["nid"], "tx_pvls_any_result": ["nid", "vl_status"],
    "vl_matrix": ["nid", "rank"], "vl_confirmed_failure": ["nid"], "vl_coverage_suppression": ["hdd"],
    "summarize_vl_by_year": ["year"], "patient_summary": ["nid", "accessfilepath"],
    "view_visit": ["nid", "accessfilepath", "visit_date"], "last_regimen_by_year": ["year", "regimen"],
    "regimen_counts": ["province", "district", "age_band", "age_group", "regimen", "vl_class"],
    "regimen_switch": ["nid", "accessfilepath"], "eligible_3mdd": ["nid", "accessfilepath"],
    "eligible_3mdd_active_counts": ["district"], "pickup_adherence": ["nid", "accessfilepath"],
    "clinical_flags_6mdd": ["nid", "accessfilepath"], "eligible_6mdd": ["nid", "accessfilepath"],
    "eligible_6mdd_facility_counts": ["facility", "status"], "mdd_uptake_by_facility": ["hdd"],
    "facility_counts_reconcile": ["facility"], "enrolled_by_facility": ["facility"],
    "eligible_vs_enrolled": ["facility"], "dispensing_counts": ["district", "year", "month", "class"],
    "silent_transfers": ["nid", "birth_date", "sex"], "identity_conflicts": ["nid", "attribute"],
    "probable_duplicates": ["hdd", "art_start", "birth_date", "sex", "max_pickup"],
    "reconcile_counts": ["accessfilepath"], "nullify_stale_exit": ["nid", "accessfilepath"],
    "pregnancy_proxy": ["nid", "accessfilepath"], "patient_identity_linkage": ["nid", "accessfilepath"],
    "approx_distinct_patients_by_province": ["province"], "approx_pickup_delay_quantiles": ["hdd"],
    "load_snapshot": ["table_name"], "overdue_pickup_stream": ["nid", "accessfilepath"],
    "daily_dispensing_stream": ["accessfilepath", "day", "class"],
}


@pytest.mark.parametrize("name", sorted(KEYED))
def test_one_row_per_key(spark, data_dir, name):
    df = getattr(jobs, name)(spark, str(data_dir / "odd"))
    keys = KEYED[name]
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1)
    assert dup.count() == 0, (name, dup.limit(3).collect())


@pytest.mark.parametrize("name", ["tx_curr_status", "patient_timeline", "tx_curr_monthly_series",
                                  "summarize_vl_by_year", "aging_flows", "pickup_adherence"])
def test_independent_of_partition_count(spark, data_dir, name):
    root = str(data_dir / "sf0.01")
    base = rows_of(getattr(jobs, name)(spark, root))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assert rows_of(getattr(jobs, name)(spark, root)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
