"""Filters and projections every report starts from.

A case belongs to the local day it opened, so date ranges filter
``local_date`` (the partition column of a stored case table, so the filter
prunes whole partitions).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger.functions.timeutil import parse_date_range, parse_instant_param, recent_range, now_utc
from caseledger.settings import DEFAULTS, Settings

OWNER = "owner"
RESPONDER = "responder"
CONDITIONAL = "conditional"
RULES = (OWNER, RESPONDER, CONDITIONAL)


def filter_date_range(cases: DataFrame, desde, hasta) -> DataFrame:
    """Cases whose opening local day lies in ``[desde, hasta]``.

    Bounds are ISO dates or datetimes (a datetime counts as its UTC date); an
    unparseable or reversed range raises ``ValueError``.
    """
    start, end = parse_date_range(desde, hasta)
    return filter_days(cases, start, end)


def filter_days(cases: DataFrame, start: dt.date, end: dt.date, column: str = "local_date") -> DataFrame:
    return cases.where(F.col(column).between(F.lit(start), F.lit(end)))


def agent_by(rule: str) -> Column:
    """The agent a case is attributed to under an attribution rule.

    ``owner`` is the current owner; ``responder`` the first-response agent,
    else the owner; ``conditional`` the responder when answered, else the owner.
    """
    owner = F.col("assigned_user_email")
    responder = F.coalesce(F.col("first_response_agent_email"), owner)
    if rule == OWNER:
        return owner
    if rule == RESPONDER:
        return responder
    if rule == CONDITIONAL:
        return F.when(F.col("answered"), responder).otherwise(owner)
    raise ValueError(f"unknown attribution rule {rule!r}; expected one of {RULES}")


def attribute_agent(cases: DataFrame) -> DataFrame:
    """Each case with its agent under the three attribution rules."""
    return cases.select(
        "case_id",
        agent_by(OWNER).alias("owner"),
        agent_by(RESPONDER).alias("responder"),
        agent_by(CONDITIONAL).alias("conditional"),
    )


def _given(value) -> bool:
    return value is not None and str(value) != "" and str(value).strip() != ""


def filter_team_agent(cases: DataFrame, team=None, agent=None, rule: str = OWNER) -> DataFrame:
    """Restrict to an exact team uuid and an exact attributed agent; blank means unset."""
    df = cases
    if _given(team):
        df = df.where(F.col("team_uuid") == F.lit(team))
    if _given(agent):
        df = df.where(agent_by(rule) == F.lit(agent))
    return df


def team_agent_view(cases: DataFrame, team=None, agent=None, rule: str = OWNER) -> DataFrame:
    """``case_id, team_uuid, agent_email`` of the cases kept by :func:`filter_team_agent`."""
    return filter_team_agent(cases, team, agent, rule).select("case_id", "team_uuid", agent_by(rule).alias("agent_email"))


def resolve_as_of(as_of) -> dt.datetime:
    """An as-of instant parameter; ``None`` means now."""
    return now_utc() if as_of is None else parse_instant_param(as_of)


def filter_recent(cases: DataFrame, hours: int, as_of=None, settings: Settings = DEFAULTS) -> DataFrame:
    """Cases opened on the local days spanned by the last ``hours`` (24, 48 or 168) before ``as_of``."""
    start, end = recent_range(hours, resolve_as_of(as_of), settings.time_zone)
    return filter_days(cases, start, end)
