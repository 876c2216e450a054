"""What happened within each case, step by step: owners and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseledger.functions.timeutil import floor_seconds_between
from caseledger.operators import cases
from caseledger.operators.scans import previous_values, running_sums


def ownership_periods(seg: DataFrame) -> DataFrame:
    """One row per case and period of ownership, to see hand-overs and how long each agent held a case.

    ``seg`` are the events with their cases (:func:`caseledger.operators.cases.segmented`).
    A period starts with the case, or with an event that names another owner,
    and ends where the next one starts or the case is closed. ``agent_email``
    is null while nobody owns the case.
    """
    changes = cases.owner_changes(seg).where("_changed").select("open_seq", "seq", "slice", "agent_email", "received_at")
    # A case has few changes of owner next to its events, but a test line's may have many: they are numbered by slice, too.
    numbered = running_sums(changes, ["open_seq"], "seq", "slice", {"period": F.lit(1)})
    following = numbered.select("open_seq", (F.col("period") - 1).alias("period"), F.col("received_at").alias("next_at"))
    closes = seg.where("in_case AND kind = 'X'").select("open_seq", F.col("received_at").alias("closed_at"))
    ended = F.coalesce("next_at", "closed_at")
    return (numbered.join(following, ["open_seq", "period"], "left").join(closes, "open_seq", "left").select(
        "open_seq", "period", "agent_email", F.col("received_at").alias("started_at_utc"), ended.alias("ended_at_utc"),
        floor_seconds_between(F.col("received_at"), ended).alias("held_seconds")))


def transcripts(seg: DataFrame, texts: DataFrame) -> DataFrame:
    """Every accepted message with its text, placed in its case and in order, for quality review and search.

    ``texts`` has ``seq``, ``text`` and ``attachments`` of the messages. A reply
    that arrives while no case is open belongs to the conversation's latest
    case so far (``after_close``), and to none before the first.
    """
    opened = previous_values(seg, [cases.CONV], "seq", "slice", {"_last_open": F.when(F.col("is_opener"), F.struct("open_seq"))})
    placed = opened.where(F.col("kind").isin("I", "S")).select(
        "seq", "conversation_href", F.when(F.col("in_case"), F.col("open_seq")).otherwise(F.col("_last_open.open_seq")).alias("open_seq"),
        "slice", "received_at", F.when(F.col("kind") == "I", "received").otherwise("sent").alias("status"),
        F.when(F.col("kind") == "S", F.col("agent_email")).alias("agent_email"),
        (~F.col("in_case") & F.col("_last_open").isNotNull()).alias("after_close"))
    group = F.struct("conversation_href", "open_seq").alias("_group")
    turns = running_sums(placed.select("*", group), ["_group"], "seq", "slice", {"turn": F.lit(1)})
    return turns.join(texts, "seq", "left").select(
        "seq", "conversation_href", "open_seq", "turn", "received_at", "status", "agent_email", "text",
        F.coalesce("attachments", F.lit(0)).cast("long").alias("attachments"), "after_close")


def close_time_curve(stored: DataFrame) -> DataFrame:
    """Per team and age in whole hours at which a case closed: the share of cases still unclosed after it.

    This is the Kaplan-Meier estimate: an open case counts up to its age at the
    table's latest update, then leaves without having closed. Closed cases
    without a close time, and cases that end before they open, are left out.
    """
    last = stored.agg(F.max("updated_at").alias("last")).first()["last"]
    end = F.when(F.col("is_closed"), F.col("closed_received_at_utc")).otherwise(F.lit(last))
    seconds = floor_seconds_between(F.col("opened_received_at_utc"), end)
    ages = (stored.where(end >= F.col("opened_received_at_utc"))
            .groupBy("team_uuid", "team_name", F.floor(seconds / 3600).alias("horas"))
            .agg(F.count("*").alias("n"), F.count_if("is_closed").alias("casos_cerrados")))
    team = Window.partitionBy("team_uuid", "team_name")
    at_risk = ages.withColumn("en_riesgo", F.sum("n").over(team.orderBy(F.desc("horas")))).where("casos_cerrados > 0")
    share = 100 * F.product(1 - F.col("casos_cerrados") / F.col("en_riesgo")).over(team.orderBy("horas"))
    return at_risk.select("team_uuid", "team_name", "horas", "en_riesgo", "casos_cerrados", share.alias("pct_sin_cerrar")).orderBy(
        "team_name", "team_uuid", "horas")
