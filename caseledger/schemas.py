"""Explicit schemas of the log, the case table and the annotation tables."""

from __future__ import annotations

from pyspark.sql import types as T

LONG, TEXT, DATE, TIME, FLAG, REAL = T.LongType(), T.StringType(), T.DateType(), T.TimestampType(), T.BooleanType(), T.DoubleType()


def columns(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


EVENT_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# One accepted, normalized webhook event.
EVENT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("local_date", T.DateType()),
    T.StructField("kind", T.StringType()),
    T.StructField("conversation_href", T.StringType()),
    T.StructField("message_uuid", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("team_uuid", T.StringType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("has_agent", T.BooleanType()),
    T.StructField("agent_email", T.StringType()),
    T.StructField("payload_at", T.TimestampType()),
    T.StructField("assignment_at", T.TimestampType()),
])
EVENT_COLUMNS = [f.name for f in EVENT.fields]

# A rejected log row.
QUARANTINE = columns(seq=LONG, received_at=TIME, body=TEXT, reason=TEXT)

# The daily message rollups.
CONVERSATION_DAY = columns(
    conversation_href=TEXT, local_date=DATE, first_inbound_at_utc=TIME, first_outbound_after_inbound_at_utc=TIME,
    inbound_count_day=LONG, outbound_count_day=LONG, answered_same_day=FLAG, team_uuid=TEXT, team_name=TEXT)
TEAM_DAY = columns(team_uuid=TEXT, local_date=DATE, team_name=TEXT, inbound_count=LONG, outbound_count=LONG,
                   conversations=LONG, answered_count=LONG)

# The case table as rebuilt from the log (keyed by the opener's seq).
CASE = T.StructType([
    T.StructField("open_seq", T.LongType()),
    T.StructField("case_id", T.StringType()),
    T.StructField("conversation_href", T.StringType()),
    T.StructField("team_uuid", T.StringType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("local_date", T.DateType()),
    T.StructField("opened_received_at_utc", T.TimestampType()),
    T.StructField("opened_payload_created_at_utc", T.TimestampType()),
    T.StructField("assigned_user_email", T.StringType()),
    T.StructField("assigned_at_utc", T.TimestampType()),
    T.StructField("answered", T.BooleanType()),
    T.StructField("first_response_at_utc", T.TimestampType()),
    T.StructField("first_response_agent_email", T.StringType()),
    T.StructField("first_response_seconds", T.LongType()),
    T.StructField("is_closed", T.BooleanType()),
    T.StructField("closed_received_at_utc", T.TimestampType()),
    T.StructField("closed_payload_closed_at_utc", T.TimestampType()),
    T.StructField("duration_seconds", T.LongType()),
    T.StructField("last_inbound_at_utc", T.TimestampType()),
    T.StructField("last_outbound_at_utc", T.TimestampType()),
    T.StructField("last_message_status", T.StringType()),
    T.StructField("was_abandoned_24h", T.BooleanType()),
])
CASE_COLUMNS = [f.name for f in CASE.fields]

# The service's stored case table, as exported (keyed by case_id).
STORED_CASE = T.StructType([
    T.StructField("case_id", T.StringType()),
    T.StructField("conversation_href", T.StringType()),
    T.StructField("team_uuid", T.StringType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("opened_received_at_utc", T.TimestampType()),
    T.StructField("opened_payload_created_at_utc", T.TimestampType()),
    T.StructField("assigned_at_utc", T.TimestampType()),
    T.StructField("first_response_at_utc", T.TimestampType()),
    T.StructField("first_response_agent_email", T.StringType()),
    T.StructField("first_response_seconds", T.LongType()),
    T.StructField("answered", T.BooleanType()),
    T.StructField("local_date", T.DateType()),
    T.StructField("assigned_user_email", T.StringType()),
    T.StructField("closed_received_at_utc", T.TimestampType()),
    T.StructField("closed_payload_closed_at_utc", T.TimestampType()),
    T.StructField("duration_seconds", T.LongType()),
    T.StructField("is_closed", T.BooleanType()),
    T.StructField("last_inbound_at_utc", T.TimestampType()),
    T.StructField("last_outbound_at_utc", T.TimestampType()),
    T.StructField("last_message_status", T.StringType()),
    T.StructField("was_abandoned_24h", T.BooleanType()),
    T.StructField("updated_at", T.TimestampType()),
])
STORED_CASE_COLUMNS = [f.name for f in STORED_CASE.fields]

# The oldest snapshot of the case table: its first twelve columns.
LEGACY_CASE = T.StructType([
    T.StructField("case_id", T.StringType()),
    T.StructField("conversation_href", T.StringType()),
    T.StructField("team_uuid", T.StringType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("opened_received_at_utc", T.TimestampType()),
    T.StructField("opened_payload_created_at_utc", T.TimestampType()),
    T.StructField("first_response_at_utc", T.TimestampType()),
    T.StructField("first_response_seconds", T.LongType()),
    T.StructField("answered", T.BooleanType()),
    T.StructField("local_date", T.DateType()),
    T.StructField("assigned_user_email", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

ANNOTATION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("fecha", T.DateType()),
    T.StructField("titulo", T.StringType()),
    T.StructField("descripcion", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("unidad", T.StringType()),
    T.StructField("afectados", T.LongType()),
    T.StructField("tipo", T.StringType()),
    T.StructField("creado_por", T.StringType()),
    T.StructField("zona", T.StringType()),
    T.StructField("desde_hora", T.StringType()),
    T.StructField("hasta_hora", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])
ANNOTATION_COLUMNS = [f.name for f in ANNOTATION.fields if f.name != "created_at"]

ANNOTATION_CHANGE = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("action", T.StringType()),
    T.StructField("evento_id", T.LongType()),
    T.StructField("body", T.StringType()),
])
