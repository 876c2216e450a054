"""Who the customers are and what they write, from accepted events with payload texts.

A contact can appear under several conversation keys, when it was filed again
or when an event lacks the usual key. Keys whose events name the same contact
uuid belong to one customer, also through a chain of shared uuids.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger.operators import cases
from caseledger.operators.components import components
from caseledger.operators.scans import previous_values, time_slice
from caseledger.schemas import TEXT
from caseledger.session import cut_lineage
from caseledger.settings import DEFAULTS, Settings

CONV = "conversation_href"


def customer_keys(events: DataFrame) -> DataFrame:
    """``conversation_href`` and ``customer_id`` of every conversation key.

    The id is the customer's smallest key in code point order. Each uuid links its
    keys to the smallest of them, not to each other, so that a uuid shared by very
    many keys gives one link a key.
    """
    named = events.where("contact_uuid <> ''").select("contact_uuid", CONV).distinct()
    smallest = named.groupBy("contact_uuid").agg(F.min(CONV).alias("b"))
    roots = components(named.join(smallest, "contact_uuid").select(F.col(CONV).alias("a"), "b"))
    return events.select(CONV).distinct().join(roots.withColumnRenamed("node", CONV), CONV, "left").select(
        CONV, F.coalesce("root", CONV).alias("customer_id"))


def customer_directory(events: DataFrame, keys: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One row per customer: messages, cases, first and last event, and the latest name and phone number.

    ``events`` also has ``contact_name`` and ``contact_phone``; ``keys`` comes from :func:`customer_keys`.
    """
    def latest(column: str) -> Column:
        given = F.col("kind").isin("I", "S") & (F.col(column) != "")
        return F.max(F.when(given, F.struct("seq", F.col(column).alias("text")))).alias(column)

    per_key = cases.segmented(events, settings, materialize=True).groupBy(CONV).agg(
        F.count_if(F.col("kind") == "I").alias("received"), F.count_if(F.col("kind") == "S").alias("sent"),
        F.count_if("is_opener").alias("cases"), F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"),
        latest("contact_name"), latest("contact_phone"))
    return per_key.join(keys, CONV).groupBy("customer_id").agg(
        F.count("*").alias("conversation_keys"),
        F.sum("received").alias("messages_received"), F.sum("sent").alias("messages_sent"), F.sum("cases").alias("cases"),
        F.min("first_seen").alias("first_seen_utc"), F.max("last_seen").alias("last_seen_utc"),
        F.max("contact_name")["text"].alias("name"), F.max("contact_phone")["text"].alias("phone_number"))


@F.arrow_udf(TEXT)
def _composed(texts: pa.Array) -> pa.Array:
    """Unicode NFC, which Spark has no function for."""
    return pa.array([t and unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string())


def wording(text: Column) -> Column:
    """A text without differences that readers don't see: composition, invisible characters, case, white space.

    NULL for a text without visible characters.
    """
    visible = F.regexp_replace(_composed(text), r"[\x{200B}-\x{200D}\x{2060}\x{FEFF}]", "")
    spaced = F.regexp_replace(F.lower(visible), r"\p{IsWhite_Space}+", " ")
    return F.nullif(F.trim(spaced), F.lit(""))


def frequent_messages(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One row per wording that customers used, with how often, and the usual reply to it.

    ``events`` also has ``text``. The reply to a message is the next outbound
    message of its conversation, if that has a wording. Of equally common replies
    the one that came first is the usual one.
    """
    messages = cut_lineage(events.where(F.col("kind").isin("I", "S")).select(
        "seq", "received_at", CONV, "kind", "text", wording(F.col("text")).alias("wording")))
    inbound = messages.where("kind = 'I' AND wording IS NOT NULL").select("seq", CONV, "wording")
    uses = (inbound.groupBy("wording", CONV).agg(F.count("*").alias("n"), F.min("seq").alias("seq"))
            .groupBy("wording").agg(F.min("seq").alias("first_seq"), F.sum("n").alias("mensajes"), F.count("*").alias("conversaciones")))

    # Read backwards, the next outbound message is the one before.
    order = time_slice(messages.select("seq", "received_at", CONV, "kind"), "received_at", settings.scan_slice_seconds).select(
        "seq", CONV, "kind", (-F.col("seq")).alias("back"), (-F.col("slice")).alias("slice"))
    next_sent = previous_values(order.where("slice IS NOT NULL"), [CONV], "back", "slice", {"reply_seq": F.when(F.col("kind") == "S", F.col("seq"))}).where(
        "kind = 'I' AND reply_seq IS NOT NULL").select("seq", "reply_seq")
    replies = messages.where("kind = 'S' AND wording IS NOT NULL").select(
        F.col("seq").alias("reply_seq"), F.col("wording").alias("reply"))
    usual = (inbound.join(next_sent, "seq").join(replies, "reply_seq")
             .groupBy("wording", "reply").agg(F.count("*").alias("n"), F.min("reply_seq").alias("reply_seq"))
             .groupBy("wording").agg(F.sum("n").alias("respondidos"), F.max_by("reply_seq", F.struct("n", -F.col("reply_seq"))).alias("reply_seq")))

    texts = messages.select("seq", "text")
    return (uses.join(usual, "wording", "left")
            .join(texts.toDF("first_seq", "texto"), "first_seq")
            .join(texts.toDF("reply_seq", "respuesta_habitual"), "reply_seq", "left")
            .select("first_seq", "texto", "mensajes", "conversaciones",
                    F.coalesce("respondidos", F.lit(0)).alias("respondidos"), "respuesta_habitual"))
