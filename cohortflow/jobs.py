"""Ready-made jobs: one function per report, taking a session and a snapshot folder.

Each ``name(spark, root)`` reads the base tables under ``root`` and returns the
report as a lazy DataFrame with the programme's standard evaluation dates.
The ``write_*`` and ``run_*`` functions add the persistent steps: replacing a
result table, resumable per-date partitions, keyed history merges, report
exports and the snapshot load.  Streaming jobs and merges keep their state in
the session's shared checkpoint folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.codes import folded
from cohortflow.plans import (approx, dispensing, enrolment, extracts, labs, linkage, programme, quality,
                              retention, summary, treatment)
from cohortflow.session import work_folder
from cohortflow.sources import sinks, snapshot
from cohortflow.sources.tables import Tables
from cohortflow.streaming import pickups as streams


def _tb(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _folder(spark: SparkSession, job: str, root: str) -> str:
    """Stable state folder per job and input snapshot."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return work_folder(spark, f"{job}/{tag}")


# ----------------------------------------------------------- treatment status

def tx_curr_status(spark, root):
    return treatment.tx_curr_status(_tb(spark, root), "2019-12-21")


def patient_timeline(spark, root):
    return treatment.patient_timeline(_tb(spark, root), "2019-12-21")


def tx_curr_by_province(spark, root):
    return treatment.tx_curr_by_province(_tb(spark, root), "2019-12-21")


def tx_curr_by_facility(spark, root):
    """Patient records per facility code and outcome on 2019-12-21."""
    return treatment.tx_curr_by_facility(_tb(spark, root), "2019-12-21")


def status_tallies(spark, root):
    return treatment.status_tallies(_tb(spark, root), "2019-12-21")


def revised_art_start(spark, root):
    return treatment.revised_art_start(_tb(spark, root), "2019-12-21")


def tx_curr_scheduled_30(spark, root):
    return treatment.tx_curr_scheduled_30(_tb(spark, root), "2019-06-21")


def tx_curr_activity_30d(spark, root):
    return treatment.tx_curr_activity_30d(_tb(spark, root), "2019-12-21")


def visit_day_offsets(spark, root):
    return treatment.visit_day_offsets(_tb(spark, root), "2019-12-21")


def aging_snapshot(spark, root):
    return treatment.aging_snapshot(_tb(spark, root), "2019-12-21")


def aging_flows(spark, root):
    return treatment.aging_flows(_tb(spark, root), "2019-09-21", "2019-12-21")


def month_pair_dropouts(spark, root):
    return treatment.month_pair_dropouts(_tb(spark, root), "2019-09-21", "2019-12-21")


def tx_curr_monthly_series(spark, root):
    return treatment.tx_curr_monthly_series(_tb(spark, root))


def activity_matrices(spark, root):
    return treatment.activity_matrices(_tb(spark, root), "2018-05-21", 13)


def activity_matrix_combined(spark, root):
    return treatment.activity_matrix_combined(_tb(spark, root), "2018-05-21", 13)


def status_history_upsert(spark, root):
    """History of status runs at 2019-09-21, 2019-12-21 and 2019-12-21 again, merged by key."""
    path = _folder(spark, "status_history", root) + "/history"
    for e in ("2019-09-21", "2019-12-21", "2019-12-21"):
        run_status_history(spark, root, path, e)
    return spark.read.parquet(path).select("nid", "accessfilepath", F.col("eval_date").cast("date"),
                                           "status", "outcome")


def run_status_history(spark, root, path, as_of):
    """Merge one status run into the history table at ``path`` keyed by (K, eval_date)."""
    run = (treatment.tx_curr_status(_tb(spark, root), as_of)
           .select("nid", "accessfilepath", F.lit(str(as_of)).alias("eval_date"), "status", "outcome"))
    sinks.merge_into_history(spark, run, path, ["nid", "accessfilepath", "eval_date"], "eval_date")


def write_tx_curr_status(spark, root, out, as_of="2019-12-21"):
    """Write the status table for one date, replacing earlier output for the same date."""
    df = treatment.tx_curr_status(_tb(spark, root), as_of).withColumn("eval_date", F.lit(str(as_of)))
    sinks.sink_table(df, out, ["eval_date"])


def write_monthly_series(spark, root, out, dates: Sequence = tuple(treatment.SERIES_DATES)):
    """Write one partition per evaluation date; a rerun computes only the dates not yet written."""
    done = set(sinks.existing_partitions(spark, out, "eval_date"))
    missing = [d for d in dates if str(d) not in done]
    if not missing:
        return []
    df = treatment.tx_curr_monthly_series(_tb(spark, root), missing)
    sinks.sink_table(df.withColumn("eval_date", F.col("eval_date").cast("string")), out, ["eval_date"])
    return missing


# ------------------------------------------------------------------ retention

def retention_12m_cohort(spark, root):
    return retention.retention_12m(_tb(spark, root), 12, "2020-02-10")


def retention_6m_cohort(spark, root):
    """Six-month retention with the N-month rules (contact within 90 days of O, pickup due in the last 60)."""
    return retention.retention_12m(_tb(spark, root), 6, "2020-02-10")


def retention_1m_cohort(spark, root):
    return retention.retention_1m(_tb(spark, root), 33, "2020-02-10")


def retention_3m_cohort(spark, root):
    return retention.retention_3m(_tb(spark, root), 120, 61, "2020-02-10")


def retention_bulletin(spark, root):
    return retention.retention_bulletin(_tb(spark, root), (6, 12, 18), 2017, "2018-12-31", "2020-02-10")


def retention_with_labs(spark, root):
    return retention.retention_with_labs(_tb(spark, root))


def retention_base_extract(spark, root):
    return retention.retention_base_extract(_tb(spark, root))


def retention_by_facility_year(spark, root):
    return retention.retention_by_facility_year(_tb(spark, root))


def write_retention_cohort(spark, root, out, months=12, run_date="2020-02-10", kind="months"):
    """Replace a retention cohort table, keeping the month count and run date with it.

    ``kind`` is 'months' (N-month rules), 'one_month' (33 days), 'three_month'
    (120 days) or 'bulletin' (6, 12 and 18 months for the 2017 starts).
    """
    tb = _tb(spark, root)
    if kind == "months":
        df = retention.retention_12m(tb, months, run_date)
    elif kind == "one_month":
        df, months = retention.retention_1m(tb, 33, run_date), 1
    elif kind == "three_month":
        df, months = retention.retention_3m(tb, 120, 61, run_date), 3
    elif kind == "bulletin":
        df = retention.retention_bulletin(tb, (6, 12, 18), 2017, "2018-12-31", run_date)
        sinks.sink_table(sinks.with_run_parameters(df, run_date=str(run_date)), out)
        return
    else:
        raise ValueError(kind)
    sinks.sink_table(sinks.with_run_parameters(df, months=int(months), run_date=str(run_date)), out)


# ----------------------------------------------------------------- laboratory

def cd4_first_last(spark, root):
    return labs.cd4_first_last(_tb(spark, root), "ABSOLUTO")


def cd4_first_next(spark, root):
    return labs.cd4_first_next(_tb(spark, root))


def cd4_matrix(spark, root):
    return labs.cd4_matrix(_tb(spark, root))


def vl_history(spark, root):
    return labs.vl_history(_tb(spark, root))


def tx_pvls(spark, root):
    return labs.tx_pvls(_tb(spark, root), "2020-02-10")


def tx_pvls_any_result(spark, root):
    return labs.tx_pvls_any_result(_tb(spark, root), "2019-12-21")


def vl_matrix(spark, root):
    return labs.vl_matrix(_tb(spark, root))


def vl_confirmed_failure(spark, root):
    return labs.vl_confirmed_failure(_tb(spark, root))


def vl_coverage_suppression(spark, root):
    return labs.vl_coverage_suppression(_tb(spark, root), "2019-12-21")


def summarize_vl_by_year(spark, root):
    return labs.summarize_vl_by_year(_tb(spark, root))


def clean_lab_results(spark, root):
    return labs.clean_lab_results(_tb(spark, root))


def write_clean_lab_results(spark, root, out, quarantine):
    """Write the cleaned lab table and the dropped rows with their reason."""
    kept, dropped = labs.clean_lab_results_split(_tb(spark, root))
    sinks.sink_table(kept, out)
    sinks.sink_table(dropped, quarantine)


# ---------------------------------------------------- summary and regimens

def patient_summary(spark, root):
    return summary.patient_summary(_tb(spark, root), "2020-02-10")


def view_viral_load(spark, root):
    return summary.view_viral_load(_tb(spark, root))


def view_cd4(spark, root):
    return summary.view_cd4(_tb(spark, root))


def view_haemoglobin(spark, root):
    return summary.view_haemoglobin(_tb(spark, root))


def view_alt(spark, root):
    return summary.view_alt(_tb(spark, root))


def view_pcr(spark, root):
    return summary.view_pcr(_tb(spark, root))


def view_anthropometry(spark, root):
    return summary.view_anthropometry(_tb(spark, root))


def view_who_stage(spark, root):
    return summary.view_who_stage(_tb(spark, root))


def view_visit(spark, root):
    return summary.view_visit(_tb(spark, root))


def last_regimen_by_year(spark, root):
    return summary.last_regimen_by_year(_tb(spark, root))


def regimen_counts(spark, root):
    return summary.regimen_counts(_tb(spark, root), "2019-10-01", "2019-12-31")


def regimen_switch(spark, root):
    return summary.regimen_switch(_tb(spark, root))


def register_views(spark, root):
    """Register the summary and analyst views under fixed names for SQL users."""
    return summary.register_views(spark, _tb(spark, root))


def write_patient_summary(spark, root, out):
    sinks.sink_table(summary.patient_summary(_tb(spark, root)), out)


# --------------------------------------------------- multi-month dispensing

def eligible_3mdd(spark, root):
    return dispensing.eligible_3mdd(_tb(spark, root), "2019-09-21")


def eligible_3mdd_active_counts(spark, root):
    return dispensing.eligible_3mdd_active_counts(_tb(spark, root), "2019-09-21")


def pickup_adherence(spark, root):
    return dispensing.pickup_adherence(_tb(spark, root))


def clinical_flags_6mdd(spark, root):
    return dispensing.clinical_flags_6mdd(_tb(spark, root), "2019-12-21")


def eligible_6mdd(spark, root):
    return dispensing.eligible_6mdd(_tb(spark, root), "2019-12-21")


def eligible_6mdd_facility_counts(spark, root):
    return dispensing.eligible_6mdd_facility_counts(_tb(spark, root), "2019-12-21")


def mdd_uptake_by_facility(spark, root):
    return dispensing.mdd_uptake_by_facility(_tb(spark, root), "2019-12-21")


def facility_counts_reconcile(spark, root):
    return dispensing.facility_counts_reconcile(_tb(spark, root), "2019-06-21", "2019-09-21")


# --------------------------------------------------------- enrolment extract

def _extract(spark, root):
    return enrolment.extract_table(_tb(spark, root))


def normalize_text_dates(spark, root):
    return enrolment.normalize_text_dates(_extract(spark, root))


def normalize_geography(spark, root):
    return enrolment.normalize_geography(_extract(spark, root), _tb(spark, root))


def enrolled_multimonth(spark, root):
    return enrolment.enrolled_multimonth(_extract(spark, root), _tb(spark, root))


def enrolled_by_facility(spark, root):
    return enrolment.enrolled_by_facility(enrolled_multimonth(spark, root))


def eligible_vs_enrolled(spark, root):
    tb = _tb(spark, root)
    elig = dispensing.eligible_3mdd_by_facility(tb, "2019-09-21", folded)
    return enrolment.eligible_vs_enrolled(elig, enrolled_by_facility(spark, root))


def run_enrolment_reports(spark, extract_paths: Sequence[str], root, out):
    """From delimited extracts: write the enrolled table and export both facility reports."""
    tb = _tb(spark, root)
    extract = enrolment.read_extracts(spark, extract_paths)
    enrolled = enrolment.enrolled_multimonth(extract, tb)
    sinks.sink_table(enrolled, f"{out}/enrolled")
    by_fac = enrolment.enrolled_by_facility(spark.read.parquet(f"{out}/enrolled"))
    sinks.sink_report(by_fac, f"{out}/enrolled_by_facility_csv", ["facility"])
    elig = dispensing.eligible_3mdd_by_facility(tb, "2019-09-21", folded)
    sinks.sink_report(enrolment.eligible_vs_enrolled(elig, by_fac), f"{out}/eligible_vs_enrolled_csv", ["facility"])


# ---------------------------------------------------------- programme extracts

def ltfu_reasons(spark, root):
    return extracts.ltfu_reasons(_tb(spark, root))


def patients_by_start_year(spark, root):
    return extracts.patients_by_start_year(_tb(spark, root), 2015)


def support_group_extract(spark, root):
    return extracts.support_group_extract(_tb(spark, root))


def test_and_start_extract(spark, root):
    return extracts.test_and_start_extract(_tb(spark, root))


def dispensing_counts(spark, root):
    return extracts.dispensing_counts(_tb(spark, root))


# ------------------------------------------------------------- data quality

def patient_trace(spark, root):
    return quality.patient_trace(_tb(spark, root))


def duplicate_patient_rows(spark, root):
    return quality.duplicate_patient_rows(_tb(spark, root))


def silent_transfers(spark, root):
    return quality.silent_transfers(_tb(spark, root))


def identity_conflicts(spark, root):
    return quality.identity_conflicts(_tb(spark, root))


def probable_duplicates(spark, root):
    return quality.probable_duplicates(_tb(spark, root))


def date_anomalies(spark, root):
    return quality.date_anomalies(_tb(spark, root))


def reconcile_counts(spark, root):
    return quality.reconcile_counts(_tb(spark, root))


def nullify_stale_exit(spark, root):
    return quality.nullify_stale_exit(_tb(spark, root))


def pregnancy_proxy(spark, root):
    return quality.pregnancy_proxy(_tb(spark, root))


def impute_next_pickup(spark, root):
    return quality.impute_next_pickup(_tb(spark, root))


def patient_identity_linkage(spark, root):
    return linkage.patient_identity_linkage(_tb(spark, root))


# ------------------------------------------------------------ approximations

def approx_distinct_patients_by_province(spark, root):
    return approx.approx_distinct_patients_by_province(_tb(spark, root), 2019)


def approx_pickup_delay_quantiles(spark, root):
    return approx.approx_pickup_delay_quantiles(_tb(spark, root), 2019)


# ------------------------------------------------------------------ loading

def load_snapshot(spark, root):
    """Per-table counts of a snapshot load (rows read, loaded, quarantined)."""
    return snapshot.snapshot_counts(spark, root, "2020-03-20")


def run_load_snapshot(spark, root, out, snapshot_date="2020-03-20"):
    return snapshot.load_snapshot(spark, root, out, snapshot_date)


# ---------------------------------------------------------------- streaming

def overdue_pickup_stream(spark, root):
    return streams.overdue_pickups(spark, root, _folder(spark, "overdue_pickups", root), "2019-12-21", streams.SNAPSHOT)


def daily_dispensing_stream(spark, root):
    return streams.daily_dispensing(spark, root, _folder(spark, "daily_dispensing", root), streams.SNAPSHOT)


# -------------------------------------------------------- programme reports

def active_by_province(spark, root):
    return programme.active_by_province(_tb(spark, root))


def active_with_exit(spark, root):
    return programme.active_with_exit(_tb(spark, root))


def status_by_time_on_art(spark, root):
    return programme.status_by_time_on_art(_tb(spark, root))


def treatment_episodes(spark, root):
    return programme.treatment_episodes(_tb(spark, root))


def time_to_treatment(spark, root):
    return programme.time_to_treatment(_tb(spark, root))


def ltfu_found_elsewhere(spark, root):
    return programme.ltfu_found_elsewhere(_tb(spark, root))


def quarterly_programme_report(spark, root):
    return programme.quarterly_programme_report(_tb(spark, root))


def write_quarterly_programme_report(spark, root, out):
    """Write the report, check that all its levels have equal totals, and export it with a header row."""
    sinks.sink_table(quarterly_programme_report(spark, root), f"{out}/table")
    report = spark.read.parquet(f"{out}/table")
    programme.check_equal_totals(report)
    sinks.sink_report(report, f"{out}/report", ["level", *programme.AREAS])


def write_patient_summary_report(spark, root, out):
    """Export the patient summary as delimited text, by patient number, with month/day/year dates."""
    sinks.sink_report(patient_summary(spark, root), out, ["nid", "accessfilepath"], us_dates=True)


def cd4_matrix_wide(spark, root):
    return labs.cd4_matrix_wide(_tb(spark, root))


def vl_matrix_wide(spark, root):
    return labs.vl_matrix_wide(_tb(spark, root))


def write_cd4_matrix_wide(spark, root, out):
    """Write the CD4 matrix with separate columns for each visit number."""
    wide = labs.spread_lists(cd4_matrix_wide(spark, root), {"test_dates": "date", "results": "cd4", "severities": "severity"})
    sinks.sink_table(wide, out)


def write_vl_matrix_wide(spark, root, out):
    """Write the viral-load matrix with separate columns for each test number."""
    sinks.sink_table(labs.spread_lists(vl_matrix_wide(spark, root), {"test_dates": "date", "results": "result"}), out)
