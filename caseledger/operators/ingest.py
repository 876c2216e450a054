"""Webhook ingest: route, validate, filter, normalize and deduplicate log rows.

Every step up to deduplication is a per-row projection of the log, so it
runs as one narrow, codegen-friendly pass with no shuffle. Deduplication
is the only shuffle: the first accepted message per ``uuid`` wins across all
conversations and all time.

Row kinds after normalization: ``O`` conversation opened, ``I`` inbound
message (status ``received``), ``S`` outbound message (``sent``), ``C`` contact
update, ``X`` conversation closed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger.functions import jsonvalue as J
from caseledger.functions.timeutil import local_day, parse_instant
from caseledger.schemas import EVENT_COLUMNS
from caseledger.session import stored
from caseledger.settings import DEFAULTS, Settings

MESSAGE = "message_created"
OPENED = "conversation_opened"
CLOSED = "conversation_closed"
CONTACT = "contact_updated"
HANDLED = (MESSAGE, OPENED, CLOSED, CONTACT)

INVALID_PAYLOAD = "invalid_payload"
UNSUPPORTED = "unsupported_event"
INVALID_REASON = {
    MESSAGE: "invalid_message",
    OPENED: "invalid_conversation_opened",
    CLOSED: "invalid_conversation_closed",
    CONTACT: "invalid_contact_updated",
}

# ---------------------------------------------------------------------------
# Routing
# ---------------------------------------------------------------------------


def spread(log: DataFrame) -> DataFrame:
    """Spread a log that arrives in fewer splits than the cluster has cores.

    JSON parsing is CPU-bound, so a small landing in one unsplittable file
    would otherwise parse in a single task. A large landing already has many
    splits and is left as it is (no shuffle). A stream's splits aren't known
    before it runs, so its batches are always spread, unless the caller of
    :func:`classify` knows that they have :func:`enough_splits`.
    """
    if not log.isStreaming and enough_splits(log):
        return log
    return log.repartition(log.sparkSession.sparkContext.defaultParallelism)


def enough_splits(log: DataFrame) -> bool:
    """Whether a log is read in as many splits as the cluster has cores."""
    return log.rdd.getNumPartitions() >= log.sparkSession.sparkContext.defaultParallelism


def routed(log: DataFrame) -> DataFrame:
    """Parse each body once and decide its route and payload position.

    Adds ``v`` (the parsed body), ``route`` (a handled kind, ``unsupported_event``
    or ``invalid_payload``), ``payload_from`` (``payload``, ``data`` or ``body``)
    and ``p`` (the payload variant).
    """
    df = log.select("*", J.parse(F.col("body")).alias("v"))
    df = df.select(
        "*",
        # A parsed body is an object exactly when its text starts with '{'.
        (F.col("v").isNotNull() & F.coalesce(F.col("body").rlike(r"^[ \t\r\n]*\{"), F.lit(False))).alias("_is_object"),
        J.field(F.col("v"), "$.event").alias("_event_v"),
        J.non_null(J.field(F.col("v"), "$.payload")).alias("_payload_v"),
        J.non_null(J.field(F.col("v"), "$.data")).alias("_data_v"),
    )
    event_v = F.col("_event_v")
    event = F.col("_event")
    invalid = ~F.col("_is_object") | (event_v.isNotNull() & ~J.is_string(event_v))
    route = (
        F.when(invalid, F.lit(INVALID_PAYLOAD))
        .when(event.isNull() | (event == "") | (event == MESSAGE), F.lit(MESSAGE))
        .when(event.isin(OPENED, CLOSED, CONTACT), event)
        .otherwise(F.lit(UNSUPPORTED))
    )
    df = df.select("*", J.as_text(event_v).alias("_event")).select("*", route.alias("route"))
    payload_from = (
        F.when(F.col("route") == INVALID_PAYLOAD, F.lit(None).cast("string"))
        .when(F.col("_payload_v").isNotNull(), F.lit("payload"))
        .when(F.col("_data_v").isNotNull(), F.lit("data"))
        .otherwise(F.lit("body"))
    )
    p = (
        F.when(F.col("payload_from") == "payload", F.col("_payload_v"))
        .when(F.col("payload_from") == "data", F.col("_data_v"))
        .when(F.col("payload_from") == "body", F.col("v"))
    )
    df = df.select("*", payload_from.alias("payload_from")).select("*", p.alias("p"))
    return df.drop("_is_object", "_event_v", "_payload_v", "_data_v").withColumnRenamed("_event", "event")


# ---------------------------------------------------------------------------
# Payload fields: each extracted once per row, then typed once
# ---------------------------------------------------------------------------

# Text fields that the rules read, by column suffix and key: of the payload, of its contact and of the contact's team.
PAYLOAD_TEXTS = {
    "uuid": "uuid",
    "status": "status",
    "channel": "channel",
    "created_at": "createdAt",
    "to": "to",
    "from": "from",
    "text": "text",
    "href": "href",
    "source": "source",
    "closed_at": "closedAt",
    "conv_href": "conversationHref",
    "assigned": "assignedUser",
    "last_update_at": "lastUpdateAt",
    "updated_at": "updatedAt",
}
CONTACT_TEXTS = {
    "c_conv_href": "conversationHref",
    "c_href": "href",
    "c_uuid": "uuid",
    "c_source": "source",
    "c_name": "name",
    "c_phone": "phoneNumber",
    "c_created_at": "createdAt",
    "c_assigned": "assignedUser",
    "c_last_update_at": "lastUpdateAt",
    "c_updated_at": "updatedAt",
}
TEAM_TEXTS = {"c_team_uuid": "uuid", "c_team_name": "name"}


def _object_of(keys: dict[str, str], *objects: str) -> str:
    return f"struct<{', '.join([*(f'`{key}`: variant' for key in keys.values()), *objects])}>"


_TEAM = _object_of(TEAM_TEXTS)
_CONTACT = _object_of(CONTACT_TEXTS, "`tags`: variant", f"`team`: {_TEAM}")
_PAYLOAD = _object_of(PAYLOAD_TEXTS, f"`contact`: {_CONTACT}")


def extracted(routed_df: DataFrame) -> DataFrame:
    """Pull every payload field the rules need out of the variant, in one walk per row.

    Adds ``t_<name>`` (the field's JSON type, NULL when absent) and ``s_<name>``
    (its text when it is a string) for each text field. The payload, its contact
    and the contact's team only have a type; theirs is ``OBJECT`` for any object,
    since naming the types of all that an object holds takes long.
    """
    df = routed_df.select("*", F.try_variant_get("p", "$", _PAYLOAD).alias("_fields"))
    at = {k: F.col(f"{parent}.{key}") for parent, keys in (
        ("_fields", PAYLOAD_TEXTS), ("_fields.contact", CONTACT_TEXTS), ("_fields.contact.team", TEAM_TEXTS)) for k, key in keys.items()}
    is_object = lambda column: F.when(F.col(column).isNotNull(), F.lit("OBJECT"))
    df = df.select(
        *[c for c in routed_df.columns if c not in ("v", "p")],
        is_object("_fields").alias("t_p"),
        F.coalesce(is_object("_fields.contact"), J.json_type(J.field(F.col("p"), "$.contact"))).alias("t_contact"),
        is_object("_fields.contact.team").alias("t_c_team"),
        F.col("_fields.contact.tags").isNotNull().alias("_has_tags"),
        J.is_string_array(F.col("_fields.contact.tags")).alias("_tags_are_strings"),
        F.size(F.try_variant_get("p", "$.attachments", "array<variant>")).alias("attachments"),
        *[J.json_type(v).alias(f"t_{k}") for k, v in at.items()],
        *[F.try_variant_get(v, "$", "string").alias(f"s_{k}") for k, v in at.items()],
    )
    texts = {f"s_{k}": F.when(F.col(f"t_{k}") == "STRING", F.col(f"s_{k}")).alias(f"s_{k}") for k in at}
    return df.select(*[texts.get(c, c) for c in df.columns])


def _present(k: str) -> Column:
    return F.col(f"t_{k}").isNotNull()


def _is_str(k: str) -> Column:
    return F.coalesce(F.col(f"t_{k}") == "STRING", F.lit(False))


def _is_json_null(k: str) -> Column:
    return F.coalesce(F.col(f"t_{k}") == "VOID", F.lit(False))


def _is_obj(k: str) -> Column:
    return F.coalesce(F.col(f"t_{k}").startswith("OBJECT"), F.lit(False))


def _opt_str(k: str) -> Column:
    return ~_present(k) | _is_str(k)


def _nullable_str(k: str) -> Column:
    return ~_present(k) | _is_str(k) | _is_json_null(k)


def _req_text(k: str) -> Column:
    return _is_str(k) & F.coalesce(F.col(f"s_{k}") != "", F.lit(False))


def _text(k: str) -> Column:
    return F.col(f"s_{k}")


def _non_null(k: str) -> Column:
    return _present(k) & ~_is_json_null(k)


def _payload_is_object() -> Column:
    return F.coalesce(F.col("t_p").startswith("OBJECT"), F.lit(False))


# ---------------------------------------------------------------------------
# Validation (per handled kind, on the payload)
# ---------------------------------------------------------------------------


def _message_valid() -> Column:
    checks = [
        _payload_is_object(),
        _req_text("uuid"),
        F.coalesce(_text("status").isin("received", "sent"), F.lit(False)),
        _req_text("channel"),
        _is_obj("contact"),
        _opt_str("created_at"),
        _opt_str("to"),
        _opt_str("from"),
        _nullable_str("text"),
        *[_opt_str(k) for k in ("c_conv_href", "c_href", "c_uuid", "c_source", "c_name", "c_phone", "c_created_at")],
        _nullable_str("c_assigned"),
        ~F.col("_has_tags") | F.col("_tags_are_strings"),
    ]
    return _all(checks)


def _opened_valid() -> Column:
    return _all([
        _payload_is_object(),
        _req_text("href"),
        _is_obj("contact"),
        _is_obj("c_team"),
        _req_text("c_team_uuid"),
        _req_text("c_team_name"),
        _opt_str("source"),
        _opt_str("created_at"),
        _nullable_str("c_assigned"),
    ])


def _closed_valid() -> Column:
    return _all([_payload_is_object(), _req_text("href"), _opt_str("source"), _opt_str("closed_at")])


def _contact_valid() -> Column:
    return _all([
        _payload_is_object(), _opt_str("uuid"), _opt_str("href"), _opt_str("conv_href"), _nullable_str("assigned"),
    ])


def _all(checks: list[Column]) -> Column:
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def validated(fields_df: DataFrame) -> DataFrame:
    """Add ``valid`` (NULL for rows not routed to a handled kind) and ``invalid_reason``."""
    route = F.col("route")
    valid = (
        F.when(route == MESSAGE, _message_valid())
        .when(route == OPENED, _opened_valid())
        .when(route == CLOSED, _closed_valid())
        .when(route == CONTACT, _contact_valid())
    )
    reason = F.when(~F.col("valid"), F.element_at(
        F.create_map(*[x for k, r in INVALID_REASON.items() for x in (F.lit(k), F.lit(r))]), route))
    return fields_df.withColumn("valid", valid).withColumn("invalid_reason", reason)


# ---------------------------------------------------------------------------
# Channel filter
# ---------------------------------------------------------------------------


def channel_checked(valid_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``kept`` and ``drop_reason`` for valid rows (NULL ``kept`` otherwise).

    Opened and closed events need ``source`` equal to the channel; messages
    need ``channel`` equal to it and a ``contact.source`` that is absent,
    empty or equal. Contact updates are always kept. Comparisons are exact.
    """
    wanted = settings.channel
    route = F.col("route")
    drop = (
        F.when(route.isin(OPENED, CLOSED) & ~F.coalesce(_text("source") == wanted, F.lit(False)),
               F.lit("non_whatsapp_source"))
        .when((route == MESSAGE) & ~F.coalesce(_text("channel") == wanted, F.lit(False)),
              F.lit("non_whatsapp_channel"))
        .when((route == MESSAGE)
              & F.coalesce((_text("c_source") != "") & (_text("c_source") != wanted), F.lit(False)),
              F.lit("non_whatsapp_source"))
    )
    return (
        valid_df.withColumn("drop_reason", F.when(F.col("valid"), drop))
        .withColumn("kept", F.when(F.col("valid"), F.col("drop_reason").isNull()))
    )


# ---------------------------------------------------------------------------
# Normalization
# ---------------------------------------------------------------------------


def normalized(kept_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Flatten kept rows of the four kinds into the event columns.

    Rows that are not kept get NULL event columns; callers filter on ``kept``.
    Contact updates read their fields from ``payload.contact`` when it is
    non-null, else from the payload itself.
    """
    route = F.col("route")
    is_msg = route == MESSAGE
    kind = (
        F.when(route == OPENED, F.lit("O"))
        .when(route == CLOSED, F.lit("X"))
        .when(route == CONTACT, F.lit("C"))
        .when(is_msg & (_text("status") == "received"), F.lit("I"))
        .when(is_msg & (_text("status") == "sent"), F.lit("S"))
    )
    in_contact = _non_null("contact")

    def contact_side(inner: str, outer: str) -> Column:
        return F.when(in_contact, F.col(inner)).otherwise(F.col(outer))

    msg_case_key = J.first_non_empty(_text("c_conv_href"), _text("c_href"), _text("c_uuid"))
    update_key = J.first_non_empty(
        contact_side("s_c_conv_href", "s_conv_href"),
        contact_side("s_c_href", "s_href"),
        contact_side("s_c_uuid", "s_uuid"),
    )
    href = (
        F.when(route.isin(OPENED, CLOSED), _text("href"))
        .when(is_msg, F.coalesce(msg_case_key, F.nullif(_text("uuid"), F.lit(""))))
        .when(route == CONTACT, update_key)
    )
    update_has_agent = F.when(in_contact, _present("c_assigned")).otherwise(_present("assigned"))
    has_agent = (
        F.when(route == OPENED, F.lit(True))
        .when(is_msg, msg_case_key.isNotNull() & _present("c_assigned"))
        .when(route == CLOSED, _present("c_assigned"))
        .when(route == CONTACT, update_has_agent)
    )
    agent = (
        F.when(route.isin(OPENED, CLOSED, MESSAGE), _text("c_assigned"))
        .when(route == CONTACT, contact_side("s_c_assigned", "s_assigned"))
    )
    payload_at = (
        F.when(route.isin(OPENED, MESSAGE), parse_instant(_text("created_at")))
        .when(route == CLOSED, parse_instant(_text("closed_at")))
    )
    # First non-null of the contact's lastUpdateAt, updatedAt, then the payload's
    # lastUpdateAt, updatedAt, createdAt; only a string can parse.
    candidates = [
        ("c_last_update_at", in_contact), ("c_updated_at", in_contact),
        ("last_update_at", F.lit(True)), ("updated_at", F.lit(True)), ("created_at", F.lit(True)),
    ]
    update_time_text = F.lit(None).cast("string")
    for k, applies in reversed(candidates):
        update_time_text = F.when(applies & _non_null(k), _text(k)).otherwise(update_time_text)
    assignment_at = (
        F.when(route == CLOSED, F.coalesce(F.col("payload_at"), F.col("received_at")))
        .when(route == CONTACT, F.coalesce(parse_instant(update_time_text), F.col("received_at")))
        .otherwise(F.col("received_at"))
    )
    team_applies = route.isin(OPENED, MESSAGE)
    k = F.col("kept")
    return (
        kept_df.withColumn("kind", F.when(k, kind))
        .withColumn("local_date", local_day(F.col("received_at"), settings.time_zone))
        .withColumn("conversation_href", F.when(k, href))
        .withColumn("message_uuid", F.when(k & is_msg, _text("uuid")))
        .withColumn("channel", F.when(k & is_msg, _text("channel")))
        .withColumn("team_uuid", F.when(k & team_applies, _text("c_team_uuid")))
        .withColumn("team_name", F.when(k & team_applies, _text("c_team_name")))
        .withColumn("has_agent", F.when(k, has_agent))
        .withColumn("agent_email", F.when(k, agent))
        .withColumn("payload_at", F.when(k, payload_at))
        .withColumn("assignment_at", F.when(k, assignment_at))
    )


# ---------------------------------------------------------------------------
# The whole per-row classification, then deduplication
# ---------------------------------------------------------------------------


def classify(log: DataFrame, settings: Settings = DEFAULTS, is_spread: bool = False) -> DataFrame:
    """Every log row with its route, validity, channel decision and event columns.

    ``stage_outcome``/``stage_reason`` hold the outcome decided before
    deduplication (NULL while the row is still a candidate event). This is
    the lazy form; jobs use :func:`classified`, which materializes it.
    """
    df = normalized(channel_checked(validated(extracted(routed(log if is_spread else spread(log)))), settings), settings)
    route = F.col("route")
    outcome = (
        F.when(route == INVALID_PAYLOAD, F.lit("rejected"))
        .when(route == UNSUPPORTED, F.lit("ignored"))
        .when(~F.col("valid"), F.lit("rejected"))
        .when(~F.col("kept"), F.lit("ignored"))
        .when((route == CONTACT) & F.col("conversation_href").isNull(), F.lit("ignored"))
        .when((route == CONTACT) & ~F.col("has_agent"), F.lit("ignored"))
    )
    reason = (
        F.when(route == INVALID_PAYLOAD, F.lit(INVALID_PAYLOAD))
        .when(route == UNSUPPORTED, F.lit(UNSUPPORTED))
        .when(~F.col("valid"), F.col("invalid_reason"))
        .when(~F.col("kept"), F.col("drop_reason"))
        .when((route == CONTACT) & F.col("conversation_href").isNull(), F.lit("missing_conversation_href"))
        .when((route == CONTACT) & ~F.col("has_agent"), F.lit("missing_assigned_user"))
    )
    # What the platform says about a message or contact in events that are not ingested.
    notice = F.when(route == UNSUPPORTED, F.struct(
        "event", F.col("s_uuid").alias("subject_uuid"), F.col("s_status").alias("status")))
    contact_uuid = (F.when((route == CONTACT) & ~_non_null("contact"), _text("uuid"))
                    .when(route.isin(*HANDLED), _text("c_uuid")))
    return (df.withColumn("stage_outcome", outcome).withColumn("stage_reason", reason)
            .withColumn("notice", notice).withColumn("contact_uuid", contact_uuid))


CLASSIFIED_COLUMNS = [
    *EVENT_COLUMNS, "route", "payload_from", "valid", "invalid_reason", "kept", "drop_reason",
    "stage_outcome", "stage_reason", "notice", "contact_uuid", "body",
]


def classified(log: DataFrame, settings: Settings = DEFAULTS, keep_bodies: str = "rejected",
               materialize: bool = True, texts: dict[str, str] | None = None, is_spread: bool = False,
               with_attachments: bool = False) -> DataFrame:
    """The classified log, parsed once and materialized.

    Each body is parsed a single time; the narrow result (routing,
    validation, channel decision, event columns, outcome so far) is written
    to the shared checkpoint folder, and every later step reads it. Reading
    the parsed result back matters beyond re-use: filters on derived columns
    would otherwise be pushed below the projection and re-evaluate the JSON
    once per use.

    ``keep_bodies`` is ``rejected`` (bodies kept only for the quarantine),
    ``messages`` (also for first-delivery archiving) or ``all``. ``texts`` names
    further columns and the text field (of :data:`PAYLOAD_TEXTS`, :data:`CONTACT_TEXTS`
    or :data:`TEAM_TEXTS`) that each takes its text from, where that is a string.
    ``with_attachments`` adds the number of ``attachments``.
    """
    df = classify(log, settings, is_spread)
    keep = {
        "rejected": F.col("stage_outcome") == "rejected",
        "messages": (F.col("stage_outcome") == "rejected") | F.col("kind").isin("I", "S"),
        "all": F.lit(True),
    }[keep_bodies]
    df = df.withColumn("body", F.when(F.coalesce(keep, F.lit(False)), F.col("body"))).select(
        *CLASSIFIED_COLUMNS, *[_text(k).alias(name) for name, k in (texts or {}).items()], *["attachments"] * with_attachments)
    return stored(df) if materialize else df


def mark_repeats(candidates: DataFrame, new_uuids: DataFrame | None = None) -> DataFrame:
    """Add ``is_repeat``: a message whose uuid an earlier candidate message already had.

    ``new_uuids`` holds the ``message_uuid`` of those that had not come before
    ``candidates``, where some had; messages of all other uuids are repeats.

    Each uuid is counted by a partial aggregate, and only those that repeat are
    stored and joined back. As long as they are few, the events themselves need
    not be shuffled, and the uuids that came once never meet in one table.
    """
    seen = candidates.where(F.col("kind").isin("I", "S")).select(
        "message_uuid", "seq", F.lit(1).alias("_n"), F.lit(new_uuids is None).alias("_new"))
    if new_uuids is not None:
        seen = seen.unionByName(new_uuids.select(
            "message_uuid", F.lit(None).cast("long").alias("seq"), F.lit(0).alias("_n"), F.lit(True).alias("_new")))
    uuids = seen.groupBy("message_uuid").agg(F.min("seq").alias("_first"), F.sum("_n").alias("_n"), F.max("_new").alias("_new"))
    repeated = stored(uuids.where("_n > 1 OR (_n = 1 AND (NOT _new OR _first IS NULL))").select(
        F.col("message_uuid").alias("_uuid"), F.when(F.col("_new"), F.col("_first")).alias("_first")))
    is_first = F.coalesce(F.col("seq") == F.col("_first"), F.lit(False))
    return candidates.join(repeated, F.col("message_uuid") == F.col("_uuid"), "left").withColumn(
        "is_repeat", F.col("_uuid").isNotNull() & ~is_first).drop("_uuid", "_first")


def candidate_rows(classified: DataFrame) -> DataFrame:
    """Rows kept by the channel filter (the normalized events, before deduplication)."""
    return classified.where(F.col("kept"))


def deduplicated(classified: DataFrame) -> DataFrame:
    """Normalized rows with ``is_repeat``; the accepted events are those not repeated and not ignored."""
    return mark_repeats(candidate_rows(classified))


def accepted(deduped: DataFrame, *more: str) -> DataFrame:
    """Accepted events: the rows that reach the case builder, in event columns and ``more``."""
    return deduped.where(~F.col("is_repeat") & F.col("stage_outcome").isNull()).select(*EVENT_COLUMNS, *more)


# ---------------------------------------------------------------------------
# Public per-step views, each over the classified log
# ---------------------------------------------------------------------------


def route_events(cl: DataFrame) -> DataFrame:
    """One row per log row: ``seq, route, payload_from``."""
    return cl.select("seq", "route", "payload_from")


def validate_events(cl: DataFrame) -> DataFrame:
    """One row per row routed to a handled kind: ``seq, kind, valid, reason``."""
    return cl.where(F.col("route").isin(*HANDLED)).select(
        "seq", F.col("route").alias("kind"), "valid", F.col("invalid_reason").alias("reason"))


def quarantine(cl: DataFrame) -> DataFrame:
    """Rejected rows with their body and reason: ``seq, received_at, body, reason``."""
    return cl.where(F.col("stage_outcome") == "rejected").select(
        "seq", "received_at", "body", F.col("stage_reason").alias("reason"))


def filter_channel(cl: DataFrame) -> DataFrame:
    """One row per valid event: ``seq, kind, kept, reason``."""
    return cl.where(F.col("valid")).select(
        "seq", F.col("route").alias("kind"), "kept", F.col("drop_reason").alias("reason"))


def normalize_events(cl: DataFrame) -> DataFrame:
    """One typed event row per row kept by the channel filter."""
    return candidate_rows(cl).select(*EVENT_COLUMNS)


def dedup_messages(cl: DataFrame) -> DataFrame:
    """Normalized rows without repeated messages (first delivery per uuid wins)."""
    return deduplicated(cl).where(~F.col("is_repeat")).select(*EVENT_COLUMNS)


def ingest_events(cl: DataFrame, *more: str) -> DataFrame:
    """The accepted events: routed, valid, on the channel, keyed and not repeated; with ``more`` columns of ``cl``."""
    return accepted(deduplicated(cl), *more)


def message_texts(cl: DataFrame) -> DataFrame:
    """``seq``, ``text`` and number of ``attachments`` of every message.

    ``cl`` has the last two as columns already, or else must keep message bodies, which are parsed again.
    """
    messages = cl.where(F.col("kind").isin("I", "S"))
    number = F.when(F.col("attachments") > 0, F.col("attachments")).otherwise(0).alias("attachments")
    if {"text", "attachments"} <= set(cl.columns):
        return messages.select("seq", "text", number)
    messages = messages.select("seq", "payload_from", J.parse(F.col("body")).alias("v"))
    payload = (F.when(F.col("payload_from") == "body", F.col("v"))
               .when(F.col("payload_from") == "data", J.field(F.col("v"), "$.data")).otherwise(J.field(F.col("v"), "$.payload")))
    return messages.select("seq", payload.alias("p")).select(
        "seq", J.as_text(J.field(F.col("p"), "$.text")).alias("text"),
        F.size(F.try_variant_get("p", "$.attachments", "array<variant>")).alias("attachments")).select("seq", "text", number)


def platform_notices(cl: DataFrame) -> DataFrame:
    """Events of kinds that are not ingested: ``seq, event``, and the ``subject_uuid`` and ``status`` they name."""
    return cl.where(F.col("notice").isNotNull()).select("seq", "notice.*")


def archive_messages(cl: DataFrame) -> DataFrame:
    """One archive row per accepted message uuid, from its first delivery, with the original body.

    ``cl`` must keep message bodies (``classified(..., keep_bodies="messages")``).
    """
    return _archive_rows(_first_deliveries(cl))


def archive_without_deleted_contacts(cl: DataFrame) -> DataFrame:
    """The archive without the messages that came before a deletion of their contact.

    Later messages of a contact stay, and a redelivery does not bring an
    erased message back, since the first delivery decides.
    """
    deletions = (
        platform_notices(cl).where("event = 'contact_deleted' AND subject_uuid IS NOT NULL")
        .groupBy(F.col("subject_uuid").alias("contact_uuid")).agg(F.max("seq").alias("deleted_seq"))
    )
    rows = _first_deliveries(cl).join(deletions, "contact_uuid", "left")
    return _archive_rows(rows.where("deleted_seq IS NULL OR deleted_seq < seq"))


def _first_deliveries(cl: DataFrame) -> DataFrame:
    return deduplicated(cl).where(F.col("kind").isin("I", "S") & ~F.col("is_repeat"))


def _archive_rows(deliveries: DataFrame) -> DataFrame:
    return deliveries.select(
        F.col("message_uuid").alias("uuid"),
        "conversation_href",
        F.when(F.col("kind") == "I", F.lit("received")).otherwise(F.lit("sent")).alias("status"),
        "channel",
        F.col("received_at").alias("created_at_utc"),
        F.col("body").alias("payload"),
    )
