"""Backfills and schema conformance for stored case tables.

Each step rewrites columns in place with a per-row expression, so all of them
are narrow (no shuffle) and idempotent: running a step on its own output
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger import schemas
from caseledger.settings import DEFAULTS, Settings


def backfill_assigned_at(cases: DataFrame) -> DataFrame:
    """Owned cases with no assignment time get their opening time."""
    fill = F.col("assigned_user_email").isNotNull() & F.col("assigned_at_utc").isNull()
    return cases.withColumn(
        "assigned_at_utc", F.when(fill, F.col("opened_received_at_utc")).otherwise(F.col("assigned_at_utc")))


def backfill_response_agent(cases: DataFrame) -> DataFrame:
    """Answered cases with no first-response agent get their owner (which may itself be null)."""
    fill = F.coalesce(F.col("answered"), F.lit(False)) & F.col("first_response_agent_email").isNull()
    return cases.withColumn(
        "first_response_agent_email",
        F.when(fill, F.col("assigned_user_email")).otherwise(F.col("first_response_agent_email")))


def abandonment_stamp(settings: Settings = DEFAULTS) -> F.Column:
    """The close-time abandonment rule, in SQL three-valued logic.

    Last message inbound, a last inbound time, and the close at least the
    threshold after it: false if any term is false, NULL if any is unknown.
    """
    return (
        (F.col("last_message_status") == "received")
        & F.col("last_inbound_at_utc").isNotNull()
        & (F.col("closed_received_at_utc")
           >= F.col("last_inbound_at_utc") + F.make_dt_interval(hours=F.lit(settings.abandonment_hours)))
    )


def backfill_abandonment(cases: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Recompute the abandonment stamp on every closed case; open cases keep theirs."""
    return cases.withColumn(
        "was_abandoned_24h",
        F.when(F.col("is_closed"), abandonment_stamp(settings)).otherwise(F.col("was_abandoned_24h")))


def conform_case_schema(older: DataFrame) -> DataFrame:
    """Bring an older case snapshot to the current stored schema.

    Columns it lacks are added as NULL, and ``is_closed`` as false; nothing
    is backfilled here.
    """
    cols = []
    for field in schemas.STORED_CASE.fields:
        if field.name in older.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name == "is_closed":
            cols.append(F.lit(False).alias("is_closed"))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return older.select(*cols)


def merge_case_history(older: DataFrame, current: DataFrame) -> DataFrame:
    """One current-schema history from an older snapshot and the current table.

    A case in both keeps the current row: the older rows are anti-joined on
    ``case_id`` (one row per key on each side), then both are unioned.
    """
    conformed = conform_case_schema(older)
    current = current.select(*schemas.STORED_CASE_COLUMNS)
    only_older = conformed.join(current.select("case_id"), "case_id", "left_anti")
    return current.unionByName(only_older.select(*schemas.STORED_CASE_COLUMNS))


def migrate_case_history(older: DataFrame, current: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Merged history with the migrations' backfills applied in order."""
    merged = merge_case_history(older, current)
    return backfill_abandonment(backfill_response_agent(backfill_assigned_at(merged)), settings)
