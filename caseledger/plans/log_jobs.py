"""Jobs over the webhook log: ingest, outcomes, case rebuild and daily rollups.

Every job starts the same way: read ``<tables_dir>/webhook_log.parquet`` with
its fixed schema and classify it once (parse, route, validate, filter,
normalize), materializing the narrow result in the shared checkpoint folder.
Everything downstream reads that result, so no body is parsed twice and a
lost executor re-reads the checkpoint instead of re-parsing the log.

Jobs that publish tables write them to a folder (a fresh one under the
checkpoint folder unless given) and return what they read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger import session
from caseledger.functions.timeutil import parse_date_range
from caseledger.operators import cases, customers, histories, ingest, outcomes, rollups
from caseledger.plans import reports
from caseledger.plans.defaults import resolve_as_of, resolve_range
from caseledger.schemas import CASE_COLUMNS, EVENT, EVENT_COLUMNS, TEAM_DAY
from caseledger.settings import DEFAULTS, Settings
from caseledger.sources.event_log import read_log_table


def classified_log(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS,
                   keep_bodies: str = "rejected", texts: dict[str, str] | None = None,
                   with_attachments: bool = False) -> DataFrame:
    """The log, classified once and materialized."""
    session.prepare(spark)
    return ingest.classified(read_log_table(spark, tables_dir), settings, keep_bodies, texts=texts,
                             with_attachments=with_attachments)


def accepted_events(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS,
                    events_path: str | None = None) -> DataFrame:
    """Accepted, deduplicated events of the log.

    With ``events_path`` they are read from the events folder an earlier
    :func:`ingest_webhook_log` run published, instead of parsing the log again.
    """
    if events_path is not None:
        session.prepare(spark)
        return read_published_events(spark, events_path)
    return ingest.ingest_events(classified_log(spark, tables_dir, settings))


def read_published_events(spark: SparkSession, events_path: str) -> DataFrame:
    """Accepted events as published by :func:`ingest_webhook_log` (partitioned by ``local_date``)."""
    return spark.read.schema(EVENT).parquet(events_path).select(*EVENT_COLUMNS)


def _out(spark: SparkSession, path: str | None, name: str) -> str:
    return path or session.scratch_path(spark, name)


# ---------------------------------------------------------------------------
# Ingest steps
# ---------------------------------------------------------------------------


def read_event_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed log with its fixed schema, times truncated to milliseconds."""
    session.prepare(spark)
    return read_log_table(spark, tables_dir)


def route_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each log row's route and payload position."""
    return ingest.route_events(classified_log(spark, tables_dir))


def validate_events_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Validity and rejection reason of each row routed to a handled kind.

    The rejected rows are written to ``path`` with their body and reason.
    """
    cl = classified_log(spark, tables_dir)
    ingest.quarantine(cl).write.mode("overwrite").parquet(_out(spark, path, "quarantine"))
    return ingest.validate_events(cl)


def filter_channel_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Channel decision for each valid event."""
    return ingest.filter_channel(classified_log(spark, tables_dir, settings))


def normalize_events_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The typed event row of every event kept by the channel filter."""
    return ingest.normalize_events(classified_log(spark, tables_dir, settings))


def dedup_messages_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Normalized events without repeated message deliveries."""
    return ingest.dedup_messages(classified_log(spark, tables_dir, settings)).select(
        "seq", "kind", "conversation_href", "message_uuid")


def append_archive(spark: SparkSession, new_rows: DataFrame, path: str, buckets: int = DEFAULTS.archive_buckets) -> DataFrame:
    """Insert into the message archive only the uuids it does not hold yet; existing rows never change.

    The archive's files are bucketed by uuid, and an archive keeps the number
    of ``buckets`` that it started with. New rows are dealt to the buckets and
    meet the archived uuids there, so the archive itself is never shuffled.
    """
    table = f"message_archive_{uuid.uuid4().hex}"
    try:
        fresh = new_rows
        if session.path_exists(spark, path):
            fresh = new_rows.join(_archived_uuids(spark, table, new_rows, path, buckets), "uuid", "left_anti").select(*new_rows.columns)
        # Dealt out before the write, so that each bucket gets one file.
        (fresh.repartition(buckets, "uuid").write.mode("append").format("parquet").bucketBy(buckets, "uuid")
         .option("path", path).saveAsTable(table))
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")  # the files stay: the table only names them
    return spark.read.schema(new_rows.schema).parquet(path)


def _archived_uuids(spark: SparkSession, table: str, rows: DataFrame, path: str, buckets: int) -> DataFrame:
    """The uuids of an archive, read through a table that knows its buckets."""
    columns = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
    quoted = path.replace("\\", r"\\").replace("'", r"\'")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY (uuid) INTO {buckets} BUCKETS LOCATION '{quoted}'")
    return spark.table(table).select("uuid")


def archive_messages_job(spark: SparkSession, tables_dir: str, path: str | None = None,
                         settings: Settings = DEFAULTS) -> DataFrame:
    """The append-only archive of distinct accepted messages with their original envelope."""
    cl = classified_log(spark, tables_dir, settings, keep_bodies="messages")
    return append_archive(spark, ingest.archive_messages(cl), _out(spark, path, "message-archive"))


def purge_deleted_contacts_job(spark: SparkSession, tables_dir: str, path: str | None = None,
                               settings: Settings = DEFAULTS) -> DataFrame:
    """Write the message archive anew, without the messages of deleted contacts.

    ``path`` must be a new folder: the old archive stays until its owner
    removes it, so that readers can move over first.
    """
    cl = classified_log(spark, tables_dir, settings, keep_bodies="messages")
    target = _out(spark, path, "purged-archive")
    if session.path_exists(spark, target):
        raise ValueError(f"{target} exists already")
    return append_archive(spark, ingest.archive_without_deleted_contacts(cl), target)


def event_outcomes_job(spark: SparkSession, tables_dir: str, path: str | None = None,
                       settings: Settings = DEFAULTS) -> DataFrame:
    """Write and return the outcome of every log row."""
    cl = classified_log(spark, tables_dir, settings)
    target = _out(spark, path, "event-outcomes")
    outcomes.event_outcomes(cl, settings, materialize=True).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*outcomes.OUTCOME_COLUMNS)


def outcome_summary_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Log rows per local day, outcome and reason, with their share of the day."""
    cl = classified_log(spark, tables_dir, settings)
    # The events with their cases are read once, and only to be counted, so they are not stored.
    return outcomes.outcome_summary(outcomes.event_outcomes(cl, settings, with_day=True))


def ingest_webhook_log(spark: SparkSession, tables_dir: str, path: str | None = None,
                       settings: Settings = DEFAULTS) -> DataFrame:
    """Land the log end to end: accepted events by day, the quarantine, and one outcome per row.

    Outputs go under ``path`` (``events/``, ``quarantine/``, ``outcomes/``);
    events are written with dynamic partition overwrite, so a rerun replaces
    exactly the days it produces. Returns the accepted events read back.
    """
    cl = classified_log(spark, tables_dir, settings)
    root = _out(spark, path, "ingest").rstrip("/")
    ingest.quarantine(cl).write.mode("overwrite").parquet(f"{root}/quarantine")
    # The dedup join feeds both the outcomes and the events: run it once.
    deduped = session.stored(ingest.deduplicated(cl).select(*EVENT_COLUMNS, "stage_outcome", "is_repeat"))
    (outcomes.event_outcomes(cl, settings, materialize=True, deduped=deduped)
     .write.mode("overwrite").parquet(f"{root}/outcomes"))
    (ingest.accepted(deduped).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("local_date").parquet(f"{root}/events"))
    return read_published_events(spark, f"{root}/events")


# ---------------------------------------------------------------------------
# Cases
# ---------------------------------------------------------------------------


def _segmented(spark: SparkSession, tables_dir: str, settings: Settings) -> DataFrame:
    return cases.segmented(accepted_events(spark, tables_dir, settings), settings, materialize=True)


def opened_cases_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Cases started by an opened event."""
    return cases.opened_cases(accepted_events(spark, tables_dir, settings), settings, materialize=True)


def inferred_cases_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Cases started by an inbound message, with their opening team."""
    return cases.inferred_cases(accepted_events(spark, tables_dir, settings), settings, materialize=True)


def case_teams_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Each case's team: from its latest opened event, else its opening message."""
    return cases.case_rows(_segmented(spark, tables_dir, settings), settings).select(
        "open_seq", "team_uuid", "team_name")


def case_assignment_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Each case's final owner and assignment time."""
    return cases.case_rows(_segmented(spark, tables_dir, settings), settings).select(
        "open_seq", "assigned_user_email", "assigned_at_utc")


def first_responses_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Each case's first agent response."""
    return cases.first_responses(_segmented(spark, tables_dir, settings))


def last_messages_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Each case's latest inbound and outbound times and the direction of its latest message."""
    return cases.case_rows(_segmented(spark, tables_dir, settings), settings).select(
        "open_seq", "last_inbound_at_utc", "last_outbound_at_utc", "last_message_status")


def case_closes_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Each case's close times and duration."""
    return cases.case_rows(_segmented(spark, tables_dir, settings), settings).select(
        "open_seq", "is_closed", "closed_received_at_utc", "closed_payload_closed_at_utc", "duration_seconds")


def abandonment_stamps_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Each case's abandonment stamp (NULL while open)."""
    return cases.case_rows(_segmented(spark, tables_dir, settings), settings).select(
        "open_seq", "was_abandoned_24h")


def case_ownership_history_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Who owned each case and when, one row per period of ownership."""
    return histories.ownership_periods(_segmented(spark, tables_dir, settings))


def case_transcripts_job(spark: SparkSession, tables_dir: str, path: str | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Write and return every message with its text, in its case and in order."""
    cl = classified_log(spark, tables_dir, settings, texts={"text": "text"}, with_attachments=True)
    seg = cases.segmented(ingest.ingest_events(cl), settings, materialize=True)
    target = _out(spark, path, "transcripts")
    found = histories.transcripts(seg, ingest.message_texts(cl))
    found.write.mode("overwrite").parquet(target)
    return spark.read.schema(found.schema).parquet(target)


def customer_directory_job(spark: SparkSession, tables_dir: str, path: str | None = None,
                           settings: Settings = DEFAULTS) -> DataFrame:
    """Write which customer each conversation key belongs to (``keys/``) and the customers (``customers/``); return these."""
    cl = classified_log(spark, tables_dir, settings, texts={"contact_name": "c_name", "contact_phone": "c_phone"})
    events = session.stored(ingest.ingest_events(cl, "contact_uuid", "contact_name", "contact_phone"))
    root = _out(spark, path, "customers").rstrip("/")
    keys = customers.customer_keys(events)
    keys.write.mode("overwrite").parquet(f"{root}/keys")
    found = customers.customer_directory(events, spark.read.schema(keys.schema).parquet(f"{root}/keys"), settings)
    found.write.mode("overwrite").parquet(f"{root}/customers")
    return spark.read.schema(found.schema).parquet(f"{root}/customers")


def frequent_messages_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """What customers write again and again, and the usual reply to it."""
    cl = classified_log(spark, tables_dir, settings, texts={"text": "text"})
    return customers.frequent_messages(ingest.ingest_events(cl, "text"), settings)


def rebuilt_cases(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS,
                  events_path: str | None = None) -> DataFrame:
    """The whole case table rebuilt from the log, or from published events (not written)."""
    return cases.build_cases(accepted_events(spark, tables_dir, settings, events_path), settings, materialize=True)


def write_cases(spark: SparkSession, case_table: DataFrame, path: str) -> DataFrame:
    """Write a case table by opening day, replacing only the days that changed; return it read back."""
    write_changed_days(spark, case_table, path)
    return spark.read.schema(case_table.schema).parquet(path).select(*CASE_COLUMNS)


def build_conversation_cases(spark: SparkSession, tables_dir: str, path: str | None = None,
                             settings: Settings = DEFAULTS, events_path: str | None = None) -> DataFrame:
    """Rebuild the case table from the whole log and write it by opening day."""
    return write_cases(spark, rebuilt_cases(spark, tables_dir, settings, events_path), _out(spark, path, "cases"))


def attended_daily_from_log(spark: SparkSession, tables_dir: str, desde=None, hasta=None,
                            settings: Settings = DEFAULTS, events_path: str | None = None) -> DataFrame:
    """From the raw log to same-day attention per opening day, in one job."""
    built = session.stored(rebuilt_cases(spark, tables_dir, settings, events_path))
    return reports.attended_daily(built, *resolve_range(built, desde, hasta), settings)


def agent_scorecard_from_log(spark: SparkSession, tables_dir: str, desde=None, hasta=None, max_seconds: int = 300,
                             k: int = 100, team=None, as_of=None, settings: Settings = DEFAULTS,
                             events_path: str | None = None) -> DataFrame:
    """From the raw log to the weighted agent scorecard, in one job."""
    built = session.stored(rebuilt_cases(spark, tables_dir, settings, events_path))
    a, b = resolve_range(built, desde, hasta)
    return reports.agent_composite_ranking(built, a, b, max_seconds, k, team,
                                           resolve_as_of(built, as_of, settings=settings), settings)


# ---------------------------------------------------------------------------
# Daily rollups
# ---------------------------------------------------------------------------


def conversation_day_rollup_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per conversation and local day: message counts and same-day answer."""
    return rollups.conversation_day_rollup(accepted_events(spark, tables_dir, settings))


def team_day_rollup_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per team and local day: message counts and the service's day counters."""
    return rollups.team_day_rollup(accepted_events(spark, tables_dir, settings))


def reply_waits_daily_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """How long customers wait for each reply, per day and team."""
    return rollups.reply_waits_daily(session.cut_lineage(accepted_events(spark, tables_dir, settings)), settings)


def message_delivery_daily_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """How many sent messages were delivered, read or failed, per day and team."""
    cl = classified_log(spark, tables_dir, settings)
    return rollups.message_delivery_daily(ingest.ingest_events(cl), ingest.platform_notices(cl))


def conversation_daily_detail_job(spark: SparkSession, tables_dir: str, conversation_href: str | None = None,
                                  desde=None, hasta=None, settings: Settings = DEFAULTS,
                                  events_path: str | None = None) -> DataFrame:
    """One conversation's daily rollup rows in a range (default: the conversation with the most days)."""
    days = session.cut_lineage(rollups.conversation_day_rollup(
        accepted_events(spark, tables_dir, settings, events_path)))
    if conversation_href is None:
        top = days.groupBy("conversation_href").count().orderBy(F.col("count").desc(), "conversation_href").first()
        conversation_href = top["conversation_href"] if top else ""
    a, b = resolve_range(days, desde, hasta)
    start, end = parse_date_range(a, b)
    return rollups.conversation_daily_detail(days, conversation_href, start, end)


def write_changed_days(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Write a table partitioned by ``local_date``, leaving the days alone whose rows are stored already.

    Days are compared by their number of rows and a sum of row hashes.
    """
    if session.path_exists(spark, path):
        df = session.cut_lineage(df)
        stored = spark.read.schema(df.schema).parquet(path).select(*df.columns)
        same = session.cut_lineage(_day_digests(df).intersect(_day_digests(stored)).select("local_date"))
        df = df.join(F.broadcast(same), "local_date", "left_anti").select(*df.columns)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("local_date").parquet(path)


def _day_digests(df: DataFrame) -> DataFrame:
    row_hash = F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in df.columns])
    return df.groupBy("local_date").agg(F.count(F.lit(1)).alias("n"), F.sum(row_hash.cast("decimal(38,0)")).alias("digest"))


def build_daily_rollups(spark: SparkSession, tables_dir: str, path: str | None = None,
                        settings: Settings = DEFAULTS, events_path: str | None = None) -> DataFrame:
    """Rebuild both rollup tables from the log; return the team table read back."""
    events = session.cut_lineage(
        accepted_events(spark, tables_dir, settings, events_path).where(F.col("kind").isin("I", "S")))
    root = _out(spark, path, "rollups").rstrip("/")
    write_changed_days(spark, rollups.conversation_day_rollup(events), f"{root}/conversation_day")
    write_changed_days(spark, rollups.team_day_rollup(events), f"{root}/team_day")
    return spark.read.schema(TEAM_DAY).parquet(f"{root}/team_day").select(*rollups.TEAM_DAY_COLUMNS)


def team_daily_detail_job(spark: SparkSession, tables_dir: str, team_uuid: str | None = None, desde=None,
                          hasta=None, settings: Settings = DEFAULTS) -> DataFrame:
    """One team's daily rollup rows in a range (default: the team with the most message-days, whole span)."""
    team_days = session.cut_lineage(rollups.team_day_rollup(accepted_events(spark, tables_dir, settings)))
    if team_uuid is None:
        top = team_days.groupBy("team_uuid").count().orderBy(F.col("count").desc(), "team_uuid").first()
        team_uuid = top["team_uuid"] if top else ""
    a, b = resolve_range(team_days, desde, hasta)
    start, end = parse_date_range(a, b)
    return rollups.team_daily_detail(team_days, team_uuid, start, end)
