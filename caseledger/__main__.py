"""Run one job from the command line (or ``spark-submit``).

Examples::

    python -m caseledger attended_daily /data/tables --desde 2024-04-01 --hasta 2024-04-30
    python -m caseledger build_conversation_cases /data/tables --out /data/cases
    python -m caseledger frt_daily /data/tables --team tm-1 --out /data/reports/frt --format json

Without ``--out`` the first rows are printed. Parameters a job does not take
are rejected.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from caseledger.plans import case_reports, log_jobs, table_jobs
from caseledger.streaming import jobs as stream_jobs

JOBS = {
    "ingest_webhook_log": log_jobs.ingest_webhook_log,
    "event_outcomes": log_jobs.event_outcomes_job,
    "outcome_summary": log_jobs.outcome_summary_job,
    "archive_messages": log_jobs.archive_messages_job,
    "build_conversation_cases": log_jobs.build_conversation_cases,
    "build_daily_rollups": log_jobs.build_daily_rollups,
    "team_daily_detail": log_jobs.team_daily_detail_job,
    "conversation_day_detail": log_jobs.conversation_daily_detail_job,
    "attended_daily_from_log": log_jobs.attended_daily_from_log,
    "agent_scorecard_from_log": log_jobs.agent_scorecard_from_log,
    "attended_daily": case_reports.attended_daily_report,
    "attended_summary": case_reports.attended_summary_report,
    "attended_by_team": case_reports.attended_by_team_report,
    "attended_with_annotations": case_reports.attended_with_annotations_report,
    "attended_recent": case_reports.attended_recent_report,
    "frt_daily": case_reports.frt_daily_report,
    "frt_percentiles_approx": case_reports.frt_percentiles_approx_report,
    "frt_sla_daily": case_reports.frt_sla_daily_report,
    "frt_by_agent": case_reports.frt_by_agent_report,
    "frt_agent_summary": case_reports.frt_agent_summary_report,
    "frt_team_summary": case_reports.frt_team_summary_report,
    "frt_agent_ranking": case_reports.frt_agent_ranking_report,
    "frt_recent": case_reports.frt_recent_report,
    "agent_composite_ranking": case_reports.agent_composite_ranking_report,
    "duration_daily": case_reports.duration_daily_report,
    "duration_agent_summary": case_reports.duration_agent_summary_report,
    "duration_team_summary": case_reports.duration_team_summary_report,
    "resolved_daily": case_reports.resolved_daily_report,
    "resolved_recent": case_reports.resolved_recent_report,
    "closed_same_day": case_reports.closed_same_day_report,
    "abandoned_live": case_reports.abandoned_live_report,
    "abandoned_live_recent": case_reports.abandoned_live_recent_report,
    "abandoned_history": case_reports.abandoned_history_report,
    "pending_daily": case_reports.pending_daily_report,
    "pending_recent": case_reports.pending_recent_report,
    "opened_daily": case_reports.opened_daily_report,
    "contact_hours": case_reports.contact_hours_report,
    "open_case_snapshot": case_reports.open_case_snapshot_report,
    "frt_sla_by_team": case_reports.frt_sla_by_team_report,
    "report_refresh": case_reports.refresh_reports,
    "apply_annotation_changes": table_jobs.apply_annotation_changes,
    "migrate_case_history": table_jobs.migrate_case_history_job,
    "stream_cases": stream_jobs.stream_cases_job,
    "stream_daily_rollups": stream_jobs.stream_daily_rollups_job,
}

# Command-line option -> job parameter.
OPTIONS = {
    "desde": str, "hasta": str, "as_of": str, "team": str, "agent": str, "team_uuid": str,
    "hours": int, "max_seconds": int, "k": int, "order": str, "path": str, "root": str, "log_dir": str,
    "events_path": str, "conversation_href": str,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="caseledger", description="Run one support-analytics job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding the input tables")
    for name, kind in OPTIONS.items():
        parser.add_argument("--" + name.replace("_", "-"), dest=name, type=kind)
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", choices=("parquet", "json"), default="parquet")
    parser.add_argument("--master", help="Spark master, when not launched by spark-submit")
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    accepted = inspect.signature(job).parameters
    params = {k: getattr(args, k) for k in OPTIONS if getattr(args, k) is not None}
    unknown = sorted(k for k in params if k not in accepted)
    if unknown:
        parser.error(f"{args.job} does not take: {', '.join('--' + k.replace('_', '-') for k in unknown)}")

    from caseledger import session

    spark = session.build(app_name=f"caseledger-{args.job}", master=args.master)
    result = job(spark, args.tables_dir, **params)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
