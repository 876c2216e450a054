"""Support cases rebuilt from accepted events, without a per-event loop.

The service folds events into cases one at a time. The same state machine is
expressed here with ordered scans and aggregates per conversation, all in
``seq`` order:

* **segment** - the number of ``X`` (closed) rows strictly before a row, so an
  ``X`` is the last row of its segment;
* **opener** - the segment's first ``O`` or ``I`` row; the case is the rows of
  the segment from the opener on (no opener, no case);
* **first response** - bracket matching over the whole conversation: each
  opener pushes its case, each ``S`` row naming an agent (a *reply*) pops the
  newest unanswered case, open or already closed. With a running level
  ``d`` (+1 per opener, -1 per reply), an opener's level is ``d`` and a reply's
  is ``d + 1``; within one level openers and replies alternate, so the j-th
  opener of a level meets the j-th reply of that level (the (j+1)-th on
  levels <= 0, whose first reply found nothing to answer);
* **assignment** - the writers of a case are its opener, later ``O`` rows and
  rows carrying the ``assignedUser`` key; the owner is the last writer's
  value and ``assigned_at`` comes from the last writer whose value differed
  from the one before it;
* everything else is a plain aggregate per case.

Ordered scans split each busy conversation into time slices of a minute (see
:mod:`caseledger.operators.scans`), so a conversation holding a large share of
the log is spread over many tasks. All others are scanned whole. Aggregates are partial (map-side
combined) and every join is on a key that is unique on one side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseledger.functions.timeutil import floor_seconds_between, iso_ms
from caseledger.operators.scans import previous_values, running_sums, time_slice
from caseledger.session import stored
from caseledger.schemas import CASE_COLUMNS
from caseledger.settings import DEFAULTS, Settings

CONV = "conversation_href"
# Event columns that no case depends on. The uuids are the bulkiest of all.
NOT_IN_CASES = ("message_uuid", "channel")


def _is(kind: str | tuple[str, ...]) -> Column:
    kinds = (kind,) if isinstance(kind, str) else kind
    return F.col("kind").isin(*kinds)


def segmented(events: DataFrame, settings: Settings = DEFAULTS, materialize: bool = False) -> DataFrame:
    """Accepted events annotated with their segment and the segment's opener.

    Adds ``slice`` (NULL in conversations that are not split), ``seg``,
    ``open_seq`` (NULL before the segment's opener), the opener's ``open_kind``,
    ``open_at``, ``open_date``, ``open_payload_at``, ``open_team_uuid``,
    ``open_team_name``, the segment's ``case_id``, and the flags ``in_case`` and
    ``is_opener``. With ``materialize`` the result is stored, since steps read it
    several times. ``events`` are read up to three times, so they should come
    from storage. The columns :data:`NOT_IN_CASES` are left out.

    Whole events are shuffled once. Only busy conversations, which are split
    into slices, need to be told what the slices before one leave behind.
    """
    events = events.drop(*NOT_IN_CASES)
    busy = events.groupBy(CONV).agg(F.count("*").alias("_n")).where(F.col("_n") > settings.whole_conversation_events)
    busy = busy.select(CONV, F.lit(True).alias("_busy"))
    busy = F.broadcast(stored(busy) if materialize else busy)
    timed = events.where(F.col("received_at").isNotNull())
    sliced = lambda how: time_slice(timed.join(busy, CONV, how), "received_at", settings.scan_slice_seconds).withColumn(
        "slice", F.when(F.col("_busy"), F.col("slice"))).drop("_busy")

    local = _opened_in_slice(sliced("left"))
    ev = local.join(_left_open(_opened_in_slice(sliced("inner"))), [CONV, "slice"], "left")
    opener = F.when(F.col("_x") == 0, F.coalesce("_carried", "_opener")).otherwise(F.col("_opener"))
    ev = ev.withColumn("seg", F.coalesce("_x_before", F.lit(0)) + F.col("_x")).withColumn("_opener", opener)
    ev = ev.select(*events.columns, "slice", "seg", "_opener.*")
    case_id = F.concat(
        F.col(CONV), F.lit("::"), iso_ms(F.col("open_at")),
        F.when(F.col("open_kind") == "I", F.lit("::inferred")).otherwise(F.lit("")),
    )
    out = (
        ev.withColumn("case_id", F.when(F.col("open_seq").isNotNull(), case_id))
        .withColumn("in_case", F.col("open_seq").isNotNull())
        .withColumn("is_opener", F.coalesce(F.col("seq") == F.col("open_seq"), F.lit(False)))
    )
    return stored(out) if materialize else out


def _opened_in_slice(ev: DataFrame) -> DataFrame:
    """Add ``_x``, the closes before each event within its slice, and ``_opener``, the first opener since the last of them."""
    opener = F.struct(
        F.col("seq").alias("open_seq"),
        F.col("kind").alias("open_kind"),
        F.col("received_at").alias("open_at"),
        F.col("local_date").alias("open_date"),
        F.col("payload_at").alias("open_payload_at"),
        F.col("team_uuid").alias("open_team_uuid"),
        F.col("team_name").alias("open_team_name"),
    )
    before = Window.partitionBy(CONV, "slice").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(CONV, "slice", "_x").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ev.withColumn("_x", F.coalesce(F.sum(_is("X").cast("long")).over(before), F.lit(0))).withColumn(
        "_opener", F.first(F.when(_is(("O", "I")), opener), ignorenulls=True).over(so_far))


def _left_open(local: DataFrame) -> DataFrame:
    """Per slice: ``_x_before``, the closes in earlier slices, and ``_carried``, the opener of the case they left open."""
    slices = local.groupBy(CONV, "slice").agg(
        F.count_if(_is("X")).alias("_n"), F.max_by(F.when(~_is("X"), F.col("_opener")), "seq").alias("_last"))
    in_order = Window.partitionBy(CONV).orderBy("slice")
    slices = slices.withColumn("_through", F.sum("_n").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # Slices with the same number of closes so far share a segment at their ends.
    same_segment = Window.partitionBy(CONV, "_through").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = slices.withColumn("_open", F.first("_last", ignorenulls=True).over(same_segment))
    return slices.select(CONV, "slice", (F.col("_through") - F.col("_n")).alias("_x_before"), F.lag("_open").over(in_order).alias("_carried"))


def first_responses(seg: DataFrame) -> DataFrame:
    """One row per case: ``open_seq, answered, first_response_*`` by bracket matching."""
    is_reply = _is("S") & F.col("agent_email").isNotNull()
    marks = seg.where(F.col("is_opener") | is_reply).select(
        CONV, "seq", "slice", "received_at", "agent_email", "is_opener",
        F.col("is_opener").cast("long").alias("_up"),
        (~F.col("is_opener")).cast("long").alias("_down"),
    )
    marks = running_sums(marks, [CONV], "seq", "slice", {"_d": F.col("_up") - F.col("_down")})
    marks = marks.withColumn("level", F.when(F.col("is_opener"), F.col("_d")).otherwise(F.col("_d") + 1))
    marks = running_sums(marks, [CONV, "level"], "seq", "slice",
                         {"_n_open": F.col("_up"), "_n_reply": F.col("_down")})
    # Within a level the k-th opener meets the k-th reply (shifted by one on levels <= 0),
    # so each (conversation, level, k) holds at most one of each: one aggregate pairs them.
    k = F.when(F.col("is_opener"), F.col("_n_open") + F.when(F.col("level") <= 0, 1).otherwise(0)).otherwise(
        F.col("_n_reply"))
    opener = F.when(F.col("is_opener"), F.struct(F.col("seq").alias("open_seq"), F.col("received_at").alias("at")))
    reply = F.when(~F.col("is_opener"), F.struct(F.col("received_at").alias("at"), F.col("agent_email").alias("agent")))
    pairs = marks.groupBy(CONV, "level", k.alias("_k")).agg(
        F.max(opener).alias("_o"), F.max(reply).alias("_r"))
    return pairs.where(F.col("_o").isNotNull()).select(
        F.col("_o.open_seq").alias("open_seq"),
        F.col("_r").isNotNull().alias("answered"),
        F.col("_r.at").alias("first_response_at_utc"),
        F.col("_r.agent").alias("first_response_agent_email"),
        floor_seconds_between(F.col("_o.at"), F.col("_r.at")).alias("first_response_seconds"),
    )


def message_order() -> Column:
    """What the latest message of a case is greatest in: the receive time, then the earlier arrival."""
    return F.struct(F.col("received_at"), -F.col("seq"))


def owner_changes(seg: DataFrame) -> DataFrame:
    """The events of cases, with the ones that set the owner (``_writer``) and those that change it (``_changed``).

    ``_prev`` is the case's writer before the event; ``_change_time`` the
    assignment time that a change brings.
    """
    rows = seg.where(F.col("in_case")).withColumn("_writer", F.col("is_opener") | F.col("has_agent"))
    rows = previous_values(
        rows, [CONV, "seg"], "seq", "slice",
        {"_prev": F.when(F.col("_writer"), F.struct(F.col("agent_email").alias("v"), F.col("seq").alias("seq")))},
    )
    changed = F.col("is_opener") | (F.col("_writer") & ~F.col("_prev.v").eqNullSafe(F.col("agent_email")))
    change_time = (
        F.when(F.col("is_opener"),
               F.when(F.coalesce(F.col("agent_email"), F.lit("")) != "", F.col("received_at")))
        .otherwise(F.when(F.col("agent_email").isNotNull(), F.col("assignment_at")))
    )
    return rows.withColumn("_changed", changed).withColumn("_change_time", change_time)


def owner_writers(seg: DataFrame) -> DataFrame:
    """:func:`owner_changes` without the events that leave the owner alone, in the columns that tell the owner."""
    return owner_changes(seg.where(F.col("is_opener") | F.col("has_agent")).select(
        CONV, "seg", "seq", "slice", "in_case", "is_opener", "has_agent", "agent_email", "received_at", "assignment_at"))


def case_rows(seg: DataFrame, settings: Settings = DEFAULTS, writers: DataFrame | None = None) -> DataFrame:
    """One row per case with everything but the first response (per-case aggregate).

    Only the assignment time needs an ordered scan, over few columns; all else
    is aggregated where the events are. Every case has that time's row, but it is
    joined from the left, so that Spark leaves the scan out for callers that don't
    select the time. ``writers`` is :func:`owner_writers` of
    ``seg`` when the caller already has it.
    """
    rows = seg.where(F.col("in_case")).withColumn("_writer", F.col("is_opener") | F.col("has_agent"))
    assigned = (owner_writers(seg) if writers is None else writers).groupBy(CONV, "seg").agg(
        F.max_by("_change_time", F.when(F.col("_changed"), F.col("seq"))).alias("assigned_at_utc"))
    msg_status = F.when(_is("I"), F.lit("received")).when(_is("S"), F.lit("sent"))
    latest_msg_order = F.when(_is(("I", "S")), message_order())
    agg = rows.groupBy(CONV, "seg").agg(
        F.first("open_seq").alias("open_seq"),
        F.first("case_id").alias("case_id"),
        F.first("open_kind").alias("_open_kind"),
        F.first("open_at").alias("opened_received_at_utc"),
        F.first("open_payload_at").alias("opened_payload_created_at_utc"),
        F.first("open_date").alias("local_date"),
        F.first("open_team_uuid").alias("_open_team_uuid"),
        F.first("open_team_name").alias("_open_team_name"),
        F.max_by(F.struct("team_uuid", "team_name"), F.when(_is("O"), F.col("seq"))).alias("_last_o_team"),
        F.max_by("agent_email", F.when(F.col("_writer"), F.col("seq"))).alias("assigned_user_email"),
        F.max(F.when(_is("I"), F.col("received_at"))).alias("last_inbound_at_utc"),
        F.max(F.when(_is("S"), F.col("received_at"))).alias("last_outbound_at_utc"),
        F.max_by(msg_status, latest_msg_order).alias("last_message_status"),
        F.max_by(F.struct(F.col("received_at").alias("at"), F.col("payload_at").alias("payload_at")),
                 F.when(_is("X"), F.col("seq"))).alias("_close"),
    ).join(assigned, [CONV, "seg"], "left")
    team_uuid = F.coalesce(
        F.col("_last_o_team.team_uuid"),
        F.coalesce(F.nullif(F.col("_open_team_uuid"), F.lit("")), F.lit(settings.unknown_team_uuid)),
    )
    team_name = F.when(F.col("_last_o_team").isNotNull(), F.col("_last_o_team.team_name")).otherwise(
        F.coalesce(F.nullif(F.col("_open_team_name"), F.lit("")), F.lit(settings.unknown_team_name))
    )
    is_closed = F.col("_close").isNotNull()
    closed_at = F.col("_close.at")
    abandoned = (
        F.coalesce(F.col("last_message_status") == "received", F.lit(False))
        & F.col("last_inbound_at_utc").isNotNull()
        & F.coalesce(
            closed_at >= F.col("last_inbound_at_utc") + F.make_dt_interval(hours=F.lit(settings.abandonment_hours)),
            F.lit(False),
        )
    )
    return agg.select(
        "open_seq", "case_id", CONV,
        team_uuid.alias("team_uuid"),
        team_name.alias("team_name"),
        "local_date", "opened_received_at_utc", "opened_payload_created_at_utc",
        "assigned_user_email", "assigned_at_utc",
        is_closed.alias("is_closed"),
        closed_at.alias("closed_received_at_utc"),
        F.col("_close.payload_at").alias("closed_payload_closed_at_utc"),
        floor_seconds_between(F.col("opened_received_at_utc"), closed_at).alias("duration_seconds"),
        "last_inbound_at_utc", "last_outbound_at_utc", "last_message_status",
        F.when(is_closed, abandoned).alias("was_abandoned_24h"),
    )


def build_cases(events: DataFrame, settings: Settings = DEFAULTS, materialize: bool = False) -> DataFrame:
    """The whole case table from accepted events: one row per case, keyed by ``open_seq``.

    ``materialize`` stores the shared intermediate steps (jobs use it;
    the result is the same either way).
    """
    seg = segmented(events, settings, materialize)
    cases = case_rows(seg, settings)
    responses = first_responses(seg)
    return cases.join(responses, "open_seq", "left").select(*CASE_COLUMNS)


# ---------------------------------------------------------------------------
# Per-rule views of the same reconstruction
# ---------------------------------------------------------------------------


def opened_cases(events: DataFrame, settings: Settings = DEFAULTS, materialize: bool = False) -> DataFrame:
    """Cases started by an opened event (``O`` openers)."""
    return _openers(events, settings, materialize).where(F.col("open_kind") == "O").select(
        "open_seq", "case_id", CONV,
        F.col("open_at").alias("opened_received_at_utc"),
        F.col("open_payload_at").alias("opened_payload_created_at_utc"),
        F.col("open_date").alias("local_date"),
    )


def inferred_cases(events: DataFrame, settings: Settings = DEFAULTS, materialize: bool = False) -> DataFrame:
    """Cases started by an inbound message (``I`` openers), with their opening team and defaults."""
    return _openers(events, settings, materialize).where(F.col("open_kind") == "I").select(
        "open_seq", "case_id", CONV,
        F.col("open_at").alias("opened_received_at_utc"),
        F.col("open_payload_at").alias("opened_payload_created_at_utc"),
        F.col("open_date").alias("local_date"),
        F.coalesce(F.nullif(F.col("open_team_uuid"), F.lit("")), F.lit(settings.unknown_team_uuid)).alias("opening_team_uuid"),
        F.coalesce(F.nullif(F.col("open_team_name"), F.lit("")), F.lit(settings.unknown_team_name)).alias("opening_team_name"),
    )


def _openers(events: DataFrame, settings: Settings, materialize: bool) -> DataFrame:
    return segmented(events, settings, materialize).where(F.col("is_opener"))


def case_outcomes(seg: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """What became of each accepted event: ``seq, outcome, reason, case_id``.

    An ``O`` opens a case (``inserted``) or finds one open (``deduped``,
    ``open_case_exists``); an ``X`` with no open case is ``ignored``
    (``no_open_case``); other messages are ``inserted``, other closes and
    contact updates ``updated``. Only ``O`` rows carry a case id.
    """
    kind = F.col("kind")
    outcome = (
        F.when((kind == "O") & ~F.col("is_opener"), F.lit("deduped"))
        .when(kind == "O", F.lit("inserted"))
        .when((kind == "X") & F.col("open_seq").isNull(), F.lit("ignored"))
        .when(kind.isin("I", "S"), F.lit("inserted"))
        .otherwise(F.lit("updated"))
    )
    reason = (
        F.when((kind == "O") & ~F.col("is_opener"), F.lit("open_case_exists"))
        .when((kind == "X") & F.col("open_seq").isNull(), F.lit("no_open_case"))
    )
    return seg.select(
        "seq", outcome.alias("outcome"), reason.alias("reason"),
        F.when(kind == "O", F.col("case_id")).alias("case_id"),
        *(extra or []),
    )
