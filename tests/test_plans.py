"""Physical-plan checks: JVM-only batch plans, sliced ordered scans, pushed filters, pruned columns."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from caseledger import session
from caseledger.operators import cases, ingest
from caseledger.plans import case_reports, log_jobs
from caseledger.sources.event_log import read_log_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_case_rebuild_runs_without_python_and_never_windows_a_whole_conversation(spark, small_dir):
    events = ingest.ingest_events(ingest.classified(read_log_table(spark, small_dir)))
    plan = _plan(cases.build_cases(events))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    windows = [line.strip() for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows
    for line in windows:
        partition, order = re.search(r"\], \[([^\]]*)\], \[([^\]]*)\]$", line).groups()
        if order.startswith("seq"):
            # Event rows are windowed one time slice of one conversation at a time.
            assert "slice" in partition, line
        else:
            # The carry-in scan runs over the per-slice summary, ordered by slice.
            assert order.startswith("slice"), line


def test_reports_push_the_day_filter_and_prune_columns(spark, medium_dir):
    df = case_reports.frt_daily_report(spark, medium_dir, desde="2024-04-05", hasta="2024-04-10")
    plan = _plan(df)
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "local_date" in scan and "PushedFilters: [IsNotNull(local_date), GreaterThanOrEqual(local_date" in scan
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", scan).group(1)
    read = {c.split("#")[0] for c in columns.split(",")}
    assert read == {"team_uuid", "team_name", "first_response_agent_email", "first_response_seconds", "answered",
                    "local_date", "assigned_user_email"}
    assert "partial_" in plan


def test_contact_hours_broadcasts_only_the_hour_counts(spark, medium_dir):
    plan = _plan(case_reports.contact_hours_report(spark, medium_dir))
    for line in plan.splitlines():
        if "BroadcastExchange" in line:
            assert "FileScan" not in line


def test_growing_archive_is_not_shuffled(spark):
    path = session.scratch_path(spark, "archive")
    rows = lambda a, b: spark.range(a, b).select(F.col("id").cast("string").alias("uuid"), F.lit("x").alias("payload"))
    log_jobs.append_archive(spark, rows(0, 3000), path, buckets=8)
    try:
        plan = _plan(rows(2000, 4000).join(log_jobs._archived_uuids(spark, "archive_plan", rows(0, 1), path, 8).hint("merge"), "uuid", "left_anti"))
    finally:
        spark.sql("DROP TABLE archive_plan")
    assert plan.count("Exchange hashpartitioning(uuid") == 1 and "SelectedBucketsCount: 8 out of 8" in plan
    assert log_jobs.append_archive(spark, rows(2000, 4000), path, buckets=8).count() == 4000


def test_reports_over_written_case_tables_prune_day_partitions(spark, small_dir, out_dir):
    import os

    from caseledger.plans import log_jobs, reports

    path = os.path.join(out_dir, "cases")
    log_jobs.build_conversation_cases(spark, small_dir, path=path)
    stored = spark.read.parquet(path)
    plan = _plan(reports.frt_daily(stored, "2024-05-03", "2024-05-05"))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert re.search(r"PartitionFilters: \[[^\]]*local_date", scan), scan
