"""Physical plans: no nested-loop or Cartesian joins, no Python per row, pruned scans."""

import os

import pytest

from parley import jobs
from parley.operators import validate

PURE_JOBS = [
    "scan_text_log", "scan_gzip_log", "validate_events", "rejected_events", "decode_events", "route_events",
    "project_messages", "project_statuses", "dedup_messages", "dedup_statuses", "filter_online_statuses",
    "first_online_per_site", "asof_last_online", "classify_messages", "label_drift_audit",
    "unlabeled_messages", "sites_never_online", "site_summary", "site_report", "emails_per_site",
    "chats_per_site", "operators_per_site", "visitors_per_site", "site_dimension", "site_summary_by_load",
    "site_summary_between", "visitor_activity", "hourly_site_activity", "operator_activity", "approx_visitors_per_site",
    "approx_operators_per_site", "approx_site_summary", "shared_id_kinds", "store_integrity_check",
    "load_history", "pending_log_files", "redelivered_files", "rejected_reason_counts",
    "per_file_event_counts", "conflicting_duplicate_ids", "replayed_event_ids", "append_new_messages",
    "append_new_statuses", "append_new_sites", "append_new_labels", "late_arrivals", "load_audit",
    "report_diff_after_load", "report_from_logs",
]
FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_nested_loops_cartesian_or_python(spark, data_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for operator in FORBIDDEN:
        assert operator not in plan, f"{name}: {operator}"


def test_summary_reads_only_needed_columns(spark, data_dir):
    plan = physical_plan(jobs.site_summary(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<from_id:string,site_id:bigint>" in plan or \
        "struct<from_id:string,site_id:bigint>" in plan
    assert "system_id" not in plan


def test_labeling_does_not_shuffle_messages(spark, data_dir):
    """The per-site first-online table is broadcast; messages go straight from scan to join."""
    df = jobs.classify_messages(spark, os.path.join(data_dir, "sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = physical_plan(df)
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_online_filter_pushed_to_scan(spark, data_dir):
    plan = physical_plan(jobs.filter_online_statuses(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,true)]" in plan


def test_a_line_is_parsed_once(spark):
    lines = spark.range(3).selectExpr("1L file_id", "id line_no", "concat('{\"id\":', id, '}') value")
    assert physical_plan(validate.judge(lines, spread=False)).count("parseJson(concat([") == 1
