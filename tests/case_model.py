"""A plain sequential model of case tracking, one event at a time.

This is the independent check of the window formulation in
``caseledger.operators.cases``: it keeps, per conversation, the open case and
every earlier case, and applies each accepted event in ``seq`` order the way
the service's handlers do.
"""

from __future__ import annotations

import datetime as dt

UNKNOWN_TEAM_UUID = "unknown"
UNKNOWN_TEAM_NAME = "Sin equipo asignado"
DAY_MS = 86_400_000


def _ms(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(round(t.timestamp() * 1000))


def _iso(t: dt.datetime) -> str:
    ms = _ms(t)
    base = dt.datetime.fromtimestamp(ms // 1000, dt.timezone.utc)
    return base.strftime("%Y-%m-%dT%H:%M:%S") + f".{ms % 1000:03d}Z"


def _local_date(t: dt.datetime) -> dt.date:
    return dt.datetime.fromtimestamp(_ms(t) / 1000 - 3 * 3600, dt.timezone.utc).date()


def build_cases(events: list[dict]) -> dict[int, dict]:
    """Apply accepted events in seq order; return cases keyed by the opener's seq."""
    cases: dict[int, dict] = {}
    open_case: dict[str, dict] = {}
    history: dict[str, list[dict]] = {}

    def reassign(case: dict, value, when) -> None:
        if case["assigned_user_email"] != value:
            case["assigned_at_utc"] = None if value is None else when
        case["assigned_user_email"] = value

    def new_case(ev: dict, inferred: bool) -> dict:
        value = ev["agent_email"]
        team_uuid = ev["team_uuid"] or (UNKNOWN_TEAM_UUID if inferred else None)
        team_name = ev["team_name"] or (UNKNOWN_TEAM_NAME if inferred else None)
        case = {
            "open_seq": ev["seq"],
            "case_id": f"{ev['conversation_href']}::{_iso(ev['received_at'])}" + ("::inferred" if inferred else ""),
            "conversation_href": ev["conversation_href"],
            "team_uuid": team_uuid,
            "team_name": team_name,
            "local_date": _local_date(ev["received_at"]),
            "opened_received_at_utc": ev["received_at"],
            "opened_payload_created_at_utc": ev["payload_at"],
            "assigned_user_email": value,
            "assigned_at_utc": ev["received_at"] if value else None,
            "answered": False,
            "first_response_at_utc": None,
            "first_response_agent_email": None,
            "first_response_seconds": None,
            "is_closed": False,
            "closed_received_at_utc": None,
            "closed_payload_closed_at_utc": None,
            "duration_seconds": None,
            "last_inbound_at_utc": None,
            "last_outbound_at_utc": None,
            "last_message_status": None,
            "was_abandoned_24h": None,
        }
        cases[ev["seq"]] = case
        open_case[ev["conversation_href"]] = case
        history.setdefault(ev["conversation_href"], []).append(case)
        return case

    for ev in sorted(events, key=lambda e: e["seq"]):
        conv = ev["conversation_href"]
        kind = ev["kind"]
        current = open_case.get(conv)
        if kind == "O":
            if current is not None:
                current["team_uuid"] = ev["team_uuid"]
                current["team_name"] = ev["team_name"]
                reassign(current, ev["agent_email"], ev["received_at"])
            else:
                new_case(ev, inferred=False)
        elif kind in ("I", "S"):
            if ev["has_agent"] and current is not None:
                reassign(current, ev["agent_email"], ev["assignment_at"])
            if kind == "I" and current is None:
                current = new_case(ev, inferred=True)
            if kind == "S" and ev["agent_email"] is not None:
                waiting = [c for c in history.get(conv, []) if not c["answered"]]
                if waiting:
                    target = waiting[-1]
                    target["answered"] = True
                    target["first_response_at_utc"] = ev["received_at"]
                    target["first_response_agent_email"] = ev["agent_email"]
                    target["first_response_seconds"] = (
                        _ms(ev["received_at"]) - _ms(target["opened_received_at_utc"])) // 1000
            current = open_case.get(conv)
            if current is not None:
                t = _ms(ev["received_at"])
                li = current["last_inbound_at_utc"]
                lo = current["last_outbound_at_utc"]
                later_in = li is None or t > _ms(li)
                later_out = lo is None or t > _ms(lo)
                if kind == "I" and later_in and later_out:
                    current["last_message_status"] = "received"
                if kind == "S" and later_out and later_in:
                    current["last_message_status"] = "sent"
                if kind == "I" and later_in:
                    current["last_inbound_at_utc"] = ev["received_at"]
                if kind == "S" and later_out:
                    current["last_outbound_at_utc"] = ev["received_at"]
        elif kind == "C":
            if current is not None and ev["has_agent"]:
                reassign(current, ev["agent_email"], ev["assignment_at"])
        elif kind == "X":
            if current is not None:
                closed = ev["received_at"]
                current["is_closed"] = True
                current["closed_received_at_utc"] = closed
                current["closed_payload_closed_at_utc"] = ev["payload_at"]
                current["duration_seconds"] = (_ms(closed) - _ms(current["opened_received_at_utc"])) // 1000
                li = current["last_inbound_at_utc"]
                current["was_abandoned_24h"] = bool(
                    current["last_message_status"] == "received"
                    and li is not None
                    and _ms(closed) >= _ms(li) + DAY_MS
                )
                if ev["has_agent"]:
                    reassign(current, ev["agent_email"], ev["assignment_at"])
                del open_case[conv]
    return cases
