"""Report jobs over a stored case table: ``(spark, tables_dir, **params) -> DataFrame``.

Each job reads ``<tables_dir>/stored_cases.parquet`` with its fixed schema and
runs one report. Unset ranges default to the table's span and unset as-of
instants to the end of its last local day (see :mod:`caseledger.plans.defaults`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger import session
from caseledger.functions.timeutil import local_day
from caseledger.operators import filters, histories
from caseledger.plans import reports
from caseledger.plans.defaults import day_span, resolve_as_of, resolve_range
from caseledger.settings import DEFAULTS, Settings
from caseledger.sources import tables


def _cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.stored_cases(spark, tables_dir)


def attended_daily_report(spark: SparkSession, tables_dir: str, desde=None, hasta=None) -> DataFrame:
    """Same-day attention per opening day (the flagship report)."""
    cases = _cases(spark, tables_dir)
    return reports.attended_daily(cases, *resolve_range(cases, desde, hasta))


def attended_summary_report(spark: SparkSession, tables_dir: str, desde=None, hasta=None) -> DataFrame:
    """Same-day attention totals over the range, one row."""
    cases = _cases(spark, tables_dir)
    return reports.attended_summary(cases, *resolve_range(cases, desde, hasta))


def attended_by_team_report(spark: SparkSession, tables_dir: str, desde=None, hasta=None) -> DataFrame:
    """Same-day attention per team and opening day."""
    cases = _cases(spark, tables_dir)
    return reports.attended_by_team(cases, *resolve_range(cases, desde, hasta))


def attended_with_annotations_report(spark: SparkSession, tables_dir: str, desde=None, hasta=None) -> DataFrame:
    """Same-day attention per day with that day's chart annotations."""
    cases = _cases(spark, tables_dir)
    notes = tables.annotations(spark, tables_dir)
    days = cases.select("local_date").union(notes.select("fecha"))
    return reports.attended_with_annotations(cases, notes, *resolve_range(days, desde, hasta))


def frt_daily_report(spark: SparkSession, tables_dir: str, desde=None, hasta=None, team=None, agent=None):
    """First-response time per day, team and agent."""
    cases = _cases(spark, tables_dir)
    return reports.frt_daily(cases, *resolve_range(cases, desde, hasta), team, agent)


def frt_percentiles_approx_report(spark: SparkSession, tables_dir: str, desde=None, hasta=None, team=None,
                                  agent=None):
    """First-response time per day, team and agent with approximate percentiles."""
    cases = _cases(spark, tables_dir)
    return reports.frt_percentiles_approx(cases, *resolve_range(cases, desde, hasta), team, agent)


def frt_sla_daily_report(spark: SparkSession, tables_dir: str, desde=None, hasta=None, max_seconds: int = 3600,
                         team=None, agent=None):
    """Share of answered cases within ``max_seconds`` (default one hour) per day, team and agent."""
    cases = _cases(spark, tables_dir)
    return reports.frt_sla_daily(cases, *resolve_range(cases, desde, hasta), max_seconds, team, agent)


def frt_by_agent_report(spark: SparkSession, tables_dir: str, desde=None, hasta=None, team=None):
    """First-response time per responding agent."""
    cases = _cases(spark, tables_dir)
    return reports.frt_by_agent(cases, *resolve_range(cases, desde, hasta), team)


def frt_agent_summary_report(spark: SparkSession, tables_dir: str, desde=None, hasta=None):
    """First-response time per responding agent, all teams."""
    cases = _cases(spark, tables_dir)
    return reports.frt_agent_summary(cases, *resolve_range(cases, desde, hasta))


def frt_team_summary_report(spark: SparkSession, tables_dir: str, desde=None, hasta=None):
    """First-response time per team."""
    cases = _cases(spark, tables_dir)
    return reports.frt_team_summary(cases, *resolve_range(cases, desde, hasta))


def frt_agent_ranking_report(spark: SparkSession, tables_dir: str, desde=None, hasta=None, order: str = "asc",
                             k: int = 10, team=None):
    """Top-k agents by average first-response time."""
    cases = _cases(spark, tables_dir)
    return reports.frt_agent_ranking(cases, *resolve_range(cases, desde, hasta), order, k, team)


def agent_composite_ranking_report(spark: SparkSession, tables_dir: str, desde=None, hasta=None,
                                   max_seconds: int = 300, k: int = 100, team=None, as_of=None):
    """Weighted agent scorecard, top-k by score."""
    cases = _cases(spark, tables_dir)
    a, b = resolve_range(cases, desde, hasta)
    return reports.agent_composite_ranking(cases, a, b, max_seconds, k, team, resolve_as_of(cases, as_of))


def duration_daily_report(spark: SparkSession, tables_dir: str, desde=None, hasta=None, team=None, agent=None):
    """Case duration per day, team and owner."""
    cases = _cases(spark, tables_dir)
    return reports.duration_daily(cases, *resolve_range(cases, desde, hasta), team, agent)


def duration_agent_summary_report(spark: SparkSession, tables_dir: str, desde=None, hasta=None):
    """Case duration per owner."""
    cases = _cases(spark, tables_dir)
    return reports.duration_agent_summary(cases, *resolve_range(cases, desde, hasta))


def duration_team_summary_report(spark: SparkSession, tables_dir: str, desde=None, hasta=None):
    """Case duration per team."""
    cases = _cases(spark, tables_dir)
    return reports.duration_team_summary(cases, *resolve_range(cases, desde, hasta))


def resolved_daily_report(spark: SparkSession, tables_dir: str, desde=None, hasta=None, team=None, agent=None):
    """Share of cases closed per day, team and owner."""
    cases = _cases(spark, tables_dir)
    return reports.resolved_daily(cases, *resolve_range(cases, desde, hasta), team, agent)


def closed_same_day_report(spark: SparkSession, tables_dir: str, desde=None, hasta=None, team=None, agent=None):
    """Share of cases closed on their opening day, per day, team and owner."""
    cases = _cases(spark, tables_dir)
    return reports.closed_same_day(cases, *resolve_range(cases, desde, hasta), team, agent)


def abandoned_live_report(spark: SparkSession, tables_dir: str, desde=None, hasta=None, as_of=None, team=None,
                          agent=None):
    """Still-open and stale cases per day, team and owner; stale ones from before ``desde`` come on their own days."""
    cases = _cases(spark, tables_dir)
    return reports.abandoned_live(cases, *resolve_range(cases, desde, hasta), resolve_as_of(cases, as_of), team, agent)


def case_reopen_rate_report(spark: SparkSession, tables_dir: str, desde=None, hasta=None) -> DataFrame:
    """Share of closed cases whose conversation came back within 24 hours, per opening day and team."""
    cases = _cases(spark, tables_dir)
    return reports.case_reopen_rate(cases, *resolve_range(cases, desde, hasta))


def backlog_trend_report(spark: SparkSession, tables_dir: str, desde=None, hasta=None) -> DataFrame:
    """Cases opened, closed and left open per day and team, up to the last day the table was written."""
    cases = _cases(spark, tables_dir)
    written = local_day(F.col("updated_at"), DEFAULTS.time_zone)
    first = desde or day_span(cases)[0].isoformat()
    last = hasta or day_span(cases.select(written.alias("day")), "day")[1].isoformat()
    return reports.backlog_trend(cases, first, last)


def agent_hourly_load_report(spark: SparkSession, tables_dir: str, desde=None, hasta=None) -> DataFrame:
    """Open cases and first responses per agent and hour, up to the last day the table was written."""
    cases = _cases(spark, tables_dir)
    written = local_day(F.col("updated_at"), DEFAULTS.time_zone)
    first = desde or day_span(cases)[0].isoformat()
    last = hasta or day_span(cases.select(written.alias("day")), "day")[1].isoformat()
    return reports.agent_hourly_load(cases, first, last)


def abandoned_history_report(spark: SparkSession, tables_dir: str, desde=None, hasta=None, as_of=None, team=None,
                             agent=None):
    """Cases opened and abandoned (stamped or stale) per day, team and owner."""
    cases = _cases(spark, tables_dir)
    a, b = resolve_range(cases, desde, hasta)
    return reports.abandoned_history(cases, a, b, resolve_as_of(cases, as_of), team, agent)


def pending_daily_report(spark: SparkSession, tables_dir: str, desde=None, hasta=None, team=None, agent=None):
    """Still-open cases per day, team and owner."""
    cases = _cases(spark, tables_dir)
    return reports.pending_daily(cases, *resolve_range(cases, desde, hasta), team, agent)


def opened_daily_report(spark: SparkSession, tables_dir: str, hours: int = 168, as_of=None, team=None, agent=None):
    """Cases opened per day, team and owner over the last ``hours`` (default 7 days)."""
    cases = _cases(spark, tables_dir)
    return reports.opened_daily(cases, hours, resolve_as_of(cases, as_of), team, agent)


def attended_recent_report(spark: SparkSession, tables_dir: str, hours: int = 168, as_of=None):
    """Same-day attention per day over the last ``hours``."""
    cases = _cases(spark, tables_dir)
    return reports.attended_recent(cases, hours, resolve_as_of(cases, as_of))


def frt_recent_report(spark: SparkSession, tables_dir: str, hours: int = 168, as_of=None, team=None, agent=None):
    """First-response time per day, team and agent over the last ``hours``."""
    cases = _cases(spark, tables_dir)
    return reports.frt_recent(cases, hours, resolve_as_of(cases, as_of), team, agent)


def resolved_recent_report(spark: SparkSession, tables_dir: str, hours: int = 168, as_of=None, team=None,
                           agent=None):
    """Share closed per day, team and owner over the last ``hours``."""
    cases = _cases(spark, tables_dir)
    return reports.resolved_recent(cases, hours, resolve_as_of(cases, as_of), team, agent)


def abandoned_live_recent_report(spark: SparkSession, tables_dir: str, hours: int = 168, as_of=None, team=None,
                                 agent=None):
    """Still-open and stale cases per day, team and owner over the last ``hours``."""
    cases = _cases(spark, tables_dir)
    return reports.abandoned_live_recent(cases, hours, resolve_as_of(cases, as_of), team, agent)


def pending_recent_report(spark: SparkSession, tables_dir: str, hours: int = 168, as_of=None, team=None,
                          agent=None):
    """Still-open cases per day, team and owner over the last ``hours``."""
    cases = _cases(spark, tables_dir)
    return reports.pending_recent(cases, hours, resolve_as_of(cases, as_of), team, agent)


def open_case_snapshot_report(spark: SparkSession, tables_dir: str, as_of=None):
    """Cases still open at ``as_of`` with their age, owner, last message and staleness."""
    cases = _cases(spark, tables_dir)
    return reports.open_case_snapshot(cases, resolve_as_of(cases, as_of))


def frt_sla_by_team_report(spark: SparkSession, tables_dir: str, desde=None, hasta=None, max_seconds: int = 3600):
    """Share of answered cases within ``max_seconds`` (default one hour) per team over the range."""
    cases = _cases(spark, tables_dir)
    return reports.frt_sla_by_team(cases, *resolve_range(cases, desde, hasta), max_seconds)


def close_time_curve_report(spark: SparkSession, tables_dir: str):
    """Per team, the share of cases still unclosed after each hour of age."""
    return histories.close_time_curve(_cases(spark, tables_dir))


def contact_hours_report(spark: SparkSession, tables_dir: str, as_of=None):
    """Cases opened in the 7 days before ``as_of`` by local hour."""
    cases = _cases(spark, tables_dir)
    return reports.contact_hours(cases, resolve_as_of(cases, as_of))


# ---------------------------------------------------------------------------
# Filters and projections as jobs
# ---------------------------------------------------------------------------


def cases_in_range(spark: SparkSession, tables_dir: str, desde=None, hasta=None) -> DataFrame:
    """Stored cases opened within the range, all columns."""
    cases = _cases(spark, tables_dir)
    return filters.filter_date_range(cases, *resolve_range(cases, desde, hasta))


def cases_for_team_agent(spark: SparkSession, tables_dir: str, team=None, agent=None,
                         rule: str = filters.CONDITIONAL) -> DataFrame:
    """``case_id, team_uuid, agent_email`` of the cases of a team and agent under an attribution rule."""
    return filters.team_agent_view(_cases(spark, tables_dir), team, agent, rule)


def recent_cases(spark: SparkSession, tables_dir: str, hours: int = 168, as_of=None,
                 settings: Settings = DEFAULTS) -> DataFrame:
    """Stored cases opened on the local days of the last ``hours`` before ``as_of``."""
    cases = _cases(spark, tables_dir)
    return filters.filter_recent(cases, hours, resolve_as_of(cases, as_of), settings)


def case_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored case's agent under the owner, responder and conditional rules."""
    return filters.attribute_agent(_cases(spark, tables_dir))


# ---------------------------------------------------------------------------
# Export and refresh
# ---------------------------------------------------------------------------


def export_report(report: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Write a report's rows as JSON lines for the BI tool, replacing the folder.

    Dates become ISO ``YYYY-MM-DD`` text; null measures are already 0 in every
    report, and null dimensions are written as explicit nulls so every record
    carries every column.
    """
    out = report.select(*[
        F.date_format(F.col(f.name), "yyyy-MM-dd").alias(f.name) if f.dataType.typeName() == "date" else F.col(f.name)
        for f in report.schema.fields
    ])
    if order_by:
        out = out.orderBy(*order_by)
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_export(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)


def export_attended_daily(spark: SparkSession, tables_dir: str, desde=None, hasta=None,
                          path: str | None = None) -> DataFrame:
    """Export the same-day attention report and return the rows read back, in day order."""
    report = attended_daily_report(spark, tables_dir, desde, hasta)
    target = path or session.scratch_path(spark, "export-attended-daily")
    export_report(report, target, ["dia"])
    schema = "dia STRING, conversaciones_entrantes BIGINT, conversaciones_atendidas_same_day BIGINT, " \
             "pct_atendidas DOUBLE"
    return read_export(spark, target, schema).orderBy("dia")


def refresh_reports(spark: SparkSession, tables_dir: str, desde=None, hasta=None, as_of=None,
                    root: str | None = None) -> DataFrame:
    """Recompute the report suite for one range and as-of instant, each into its own folder.

    Returns one row per report: its name, the folder and the rows written.
    """
    cases = _cases(spark, tables_dir).persist()
    a, b = resolve_range(cases, desde, hasta)
    instant = resolve_as_of(cases, as_of)
    notes = tables.annotations(spark, tables_dir)
    suite = {
        "attended_daily": reports.attended_daily(cases, a, b),
        "attended_summary": reports.attended_summary(cases, a, b),
        "attended_by_team": reports.attended_by_team(cases, a, b),
        "attended_with_annotations": reports.attended_with_annotations(cases, notes, a, b),
        "frt_daily": reports.frt_daily(cases, a, b),
        "frt_sla_daily": reports.frt_sla_daily(cases, a, b, 3600),
        "frt_agent_summary": reports.frt_agent_summary(cases, a, b),
        "frt_team_summary": reports.frt_team_summary(cases, a, b),
        "frt_agent_ranking": reports.frt_agent_ranking(cases, a, b),
        "agent_composite_ranking": reports.agent_composite_ranking(cases, a, b, as_of=instant),
        "duration_daily": reports.duration_daily(cases, a, b),
        "duration_agent_summary": reports.duration_agent_summary(cases, a, b),
        "duration_team_summary": reports.duration_team_summary(cases, a, b),
        "resolved_daily": reports.resolved_daily(cases, a, b),
        "closed_same_day": reports.closed_same_day(cases, a, b),
        "abandoned_live": reports.abandoned_live(cases, a, b, instant),
        "abandoned_history": reports.abandoned_history(cases, a, b, instant),
        "pending_daily": reports.pending_daily(cases, a, b),
        "opened_daily": reports.opened_daily(cases, 168, instant),
        "contact_hours": reports.contact_hours(cases, instant),
    }
    base = (root or session.scratch_path(spark, "report-refresh")).rstrip("/")
    written = []
    for name, df in suite.items():
        target = f"{base}/{name}"
        df.write.mode("overwrite").parquet(target)
        written.append((name, target, spark.read.parquet(target).count()))
    cases.unpersist()
    return spark.createDataFrame(written, "report STRING, path STRING, rows BIGINT")
