"""Routing, validation, channel filter, normalization, deduplication and outcomes on hand-built logs."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from caseledger.operators import ingest
from caseledger.schemas import EVENT_LOG

T0 = dt.datetime(2024, 5, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def _log(spark, bodies):
    rows = [(i + 1, T0 + dt.timedelta(seconds=i), b if isinstance(b, str) or b is None else json.dumps(b))
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, EVENT_LOG)


def _contact(**extra):
    base = {"conversationHref": "conv-1", "team": {"uuid": "t-1", "name": "Team 1"}}
    base.update(extra)
    return base


def _msg(uuid="m-1", status="received", channel="whatsapp", **contact):
    return {"uuid": uuid, "status": status, "channel": channel, "contact": _contact(**contact)}


# The bodies below are made up for the tests.
BODIES = [
    {"event": "message_created", "payload": _msg("m-1")},                                  # 1 message, payload
    {"event": "message_created", "payload": None, "data": _msg("m-2")},                    # 2 null payload -> data
    _msg("m-3", status="sent", assignedUser="a@x.test"),                                   # 3 bare body message
    {"event": "", "data": _msg("m-4")},                                                    # 4 empty event -> message
    {"event": None, "data": _msg("m-5")},                                                  # 5 null event -> invalid
    {"event": 7, "data": _msg("m-6")},                                                     # 6 numeric event -> invalid
    '{"event": "message_created", "data": {"uuid": "m-7"',                                 # 7 truncated JSON
    '[1, 2]',                                                                              # 8 not an object
    '',                                                                                    # 9 empty body
    '{"a": 1, "a": 2}',                                                                    # 10 repeated key
    {"event": "message_status_updated", "payload": {"uuid": "m-1"}},                       # 11 unsupported
    {"event": "Message_Created", "payload": _msg("m-12")},                                 # 12 case-sensitive kind
    {"event": "message_created", "data": dict(_msg("m-13"), createdAt=None)},              # 13 null createdAt
    {"event": "message_created", "data": dict(_msg("m-14"), createdAt="nope")},            # 14 bad createdAt
    {"event": "message_created", "data": _msg("m-15", channel="telegram")},                # 15 other channel
    {"event": "message_created", "data": _msg("m-16", source="telegram")},                 # 16 other source
    {"event": "message_created", "data": _msg("m-15")},                                    # 17 uuid first seen dropped
    {"event": "message_created", "data": _msg("m-1")},                                     # 18 repeated uuid
    {"event": "message_created", "data": dict(_msg("m-19"), status="read")},               # 19 bad status
    {"event": "message_created", "data": _msg("m-20", conversationHref="", href="conv-2")},  # 20 empty key -> href
    {"event": "conversation_opened", "payload": {"href": "conv-3", "source": "whatsapp",
                                                 "contact": {"team": {"uuid": "t-1", "name": "T"}}}},  # 21 opened
    {"event": "conversation_opened", "payload": {"href": "conv-3", "source": "whatsapp",
                                                 "contact": {"team": {"uuid": "t-1", "name": "T"}}}},  # 22 open exists
    {"event": "conversation_opened", "payload": {"href": "conv-4", "contact": {"team": {"uuid": "t", "name": "T"}}}},
    {"event": "conversation_opened", "payload": {"href": "conv-4", "source": "whatsapp", "contact": {}}},  # 24
    {"event": "conversation_closed", "payload": {"href": "conv-3", "source": "whatsapp"}},  # 25 closes conv-3
    {"event": "conversation_closed", "payload": {"href": "conv-3", "source": "whatsapp"}},  # 26 no open case
    {"event": "contact_updated", "payload": {"conversationHref": "conv-1", "assignedUser": None}},  # 27 update
    {"event": "contact_updated", "payload": {"uuid": "ct-9"}},                              # 28 no assignedUser key
    {"event": "contact_updated", "payload": {"assignedUser": "a@x.test"}},                  # 29 no key at all
    {"event": "contact_updated", "payload": {"contact": {"href": "conv-1", "assignedUser": "b@x.test",
                                                         "updatedAt": "2024-05-01T11:00:00Z"}}},  # 30 nested
    {"uuid": "m-31", "status": "received", "channel": "whatsapp", "contact": {"uuid": "ct-31"}},  # 31 key = contact uuid
    {"uuid": "m-32", "status": "received", "channel": "whatsapp", "contact": {"assignedUser": "a@x.test"}},  # 32
    {"event": "message_created", "data": dict(_msg("m-33"), text=None)},                   # 33 null text is fine
    {"event": "message_created", "data": _msg("m-34", tags=["a", 1])},                     # 34 bad tags
]


@pytest.fixture(scope="module")
def classified(spark):
    return ingest.classified(_log(spark, BODIES))


def _by_seq(df, *cols):
    return {r["seq"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_routes(spark, classified):
    routes = _by_seq(ingest.route_events(classified), "route", "payload_from")
    assert routes[1] == ("message_created", "payload")
    assert routes[2] == ("message_created", "data")
    assert routes[3] == ("message_created", "body")
    assert routes[4] == ("message_created", "data")
    for seq in (5, 6, 7, 8, 9, 10):
        assert routes[seq] == ("invalid_payload", None), seq
    assert routes[11][0] == routes[12][0] == "unsupported_event"
    assert routes[21] == ("conversation_opened", "payload")


def test_validation(spark, classified):
    v = _by_seq(ingest.validate_events(classified), "kind", "valid", "reason")
    assert v[13] == ("message_created", False, "invalid_message")
    assert v[14][1] is True
    assert v[19][1] is False and v[34][1] is False and v[33][1] is True
    assert v[24] == ("conversation_opened", False, "invalid_conversation_opened")
    assert v[23][1] is True
    assert 5 not in v and 11 not in v


def test_channel_filter(spark, classified):
    f = _by_seq(ingest.filter_channel(classified), "kept", "reason")
    assert f[15] == (False, "non_whatsapp_channel")
    assert f[16] == (False, "non_whatsapp_source")
    assert f[23] == (False, "non_whatsapp_source")
    assert f[27] == (True, None)


def test_normalized_events(spark, classified):
    ev = {r["seq"]: r for r in ingest.normalize_events(classified).collect()}
    assert ev[3]["kind"] == "S" and ev[3]["agent_email"] == "a@x.test" and ev[3]["has_agent"]
    assert ev[14]["payload_at"] is None
    assert ev[20]["conversation_href"] == "conv-2"
    assert ev[30]["conversation_href"] == "conv-1" and ev[30]["agent_email"] == "b@x.test"
    assert ev[30]["assignment_at"].replace(tzinfo=dt.timezone.utc) == dt.datetime(2024, 5, 1, 11, tzinfo=dt.timezone.utc)
    assert ev[27]["has_agent"] and ev[27]["agent_email"] is None
    assert ev[31]["conversation_href"] == "ct-31" and not ev[31]["has_agent"]
    assert ev[32]["conversation_href"] == "m-32" and not ev[32]["has_agent"] and ev[32]["agent_email"] == "a@x.test"
    assert ev[1]["local_date"] == dt.date(2024, 5, 1)


def test_dedup_first_delivery_wins(spark, classified):
    kept = {r["seq"] for r in ingest.dedup_messages(classified).collect()}
    assert 1 in kept and 18 not in kept
    assert 17 in kept  # the earlier delivery of m-15 was on another channel


def test_quarantine_keeps_bodies(spark, classified):
    q = _by_seq(ingest.quarantine(classified), "body", "reason")
    assert q[9] == ("", "invalid_payload")
    assert q[13][1] == "invalid_message" and '"createdAt": null' in q[13][0]


def test_archive_keeps_first_delivery(spark):
    cl = ingest.classified(_log(spark, BODIES), keep_bodies="messages")
    rows = {r["uuid"]: r for r in ingest.archive_messages(cl).collect()}
    assert rows["m-1"]["payload"] == json.dumps(BODIES[0])
    assert rows["m-3"]["status"] == "sent"
    assert "m-16" not in rows and "m-13" not in rows


def test_few_repeats_are_found_without_a_shuffle_of_the_events(spark, small_dir, capsys):
    from caseledger.sources.event_log import read_log_table

    cl = ingest.classified(read_log_table(spark, small_dir))
    ingest.deduplicated(cl).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_repeats_within_a_batch_and_of_earlier_ones(spark):
    """The uuids are made up for the test: b comes twice, c came in an earlier batch, d did and comes twice."""
    rows = [(1, "I", "a"), (2, "S", "b"), (3, "I", "b"), (4, "I", "c"), (5, "I", "d"), (6, "I", "d"), (7, "O", None)]
    candidates = spark.createDataFrame(rows, "seq long, kind string, message_uuid string")
    repeats = lambda marked: {r["seq"] for r in marked.where("is_repeat").collect()}
    assert repeats(ingest.mark_repeats(candidates)) == {3, 6}
    new = spark.createDataFrame([("a",), ("b",)], "message_uuid string")
    marked = ingest.mark_repeats(candidates, new)
    assert marked.count() == len(rows) and repeats(marked) == {3, 4, 5, 6}
