"""Small helpers for building inputs and comparing rows in tests."""

from __future__ import annotations

import datetime as dt

from caseledger.schemas import EVENT

BASE = dt.datetime(2024, 1, 10, 12, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    """An instant ``seconds`` after 2024-01-10T12:00:00Z, to the millisecond."""
    return BASE + dt.timedelta(milliseconds=round(seconds * 1000))


def event(seq, kind, conv, t, agent=None, has_agent=None, team=("team-1", "Team 1"), payload_at=None,
          assignment_at=None, uuid=None):
    """A normalized accepted event row (a dict in the event schema)."""
    if has_agent is None:
        has_agent = kind in ("O", "C") or agent is not None
    team_uuid, team_name = team if kind in ("O", "I", "S") and team else (None, None)
    return {
        "seq": seq,
        "received_at": t,
        "local_date": (t - dt.timedelta(hours=3)).date(),
        "kind": kind,
        "conversation_href": conv,
        "message_uuid": (uuid or f"m-{seq}") if kind in ("I", "S") else None,
        "channel": "whatsapp" if kind in ("I", "S") else None,
        "team_uuid": team_uuid,
        "team_name": team_name,
        "has_agent": has_agent,
        "agent_email": agent,
        "payload_at": payload_at,
        "assignment_at": assignment_at or t,
    }


def events_df(spark, rows):
    ordered = [tuple(r[f.name] for f in EVENT.fields) for r in rows]
    return spark.createDataFrame(ordered, EVENT)


def ms(value):
    """Instants as epoch milliseconds, whatever their time-zone awareness."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return int(round(value.timestamp() * 1000))
    return value


def normalize_row(row: dict) -> dict:
    return {k: ms(v) for k, v in row.items()}
