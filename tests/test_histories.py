"""Owners and messages of cases against a plain walk over the events."""

from __future__ import annotations

import json
import random

from caseledger.operators import cases, histories, ingest
from tests.helpers import at, event, events_df, ms


def _walk(rows):
    """Periods of ownership and the messages' places, one event at a time."""
    periods, places, turns = [], [], {}
    current, latest = {}, {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        conv, kind = r["conversation_href"], r["kind"]
        opens = kind in "OI" and conv not in current
        if opens:
            current[conv] = latest[conv] = r["seq"]
        case = current.get(conv)
        if case and (opens or r["has_agent"]):
            mine = [p for p in periods if p[0] == case]
            if not mine or mine[-1][2] != r["agent_email"]:
                if mine:
                    mine[-1][4] = ms(r["received_at"])
                periods.append([case, len(mine) + 1, r["agent_email"], ms(r["received_at"]), None])
        if kind in "IS":
            open_seq = case or latest.get(conv)
            turn = turns[conv, open_seq] = turns.get((conv, open_seq), 0) + 1
            places.append((r["seq"], open_seq, turn, "received" if kind == "I" else "sent", r["agent_email"] if kind == "S" else None,
                           f"text {r['seq']}", case is None and open_seq is not None))
        if kind == "X" and case:
            [p for p in periods if p[0] == case][-1][4] = ms(r["received_at"])
            del current[conv]
    return sorted(map(tuple, periods)), places


def test_random_conversations(spark):
    rng = random.Random(14)
    rows = []
    for seq in range(1, 301):
        kind = rng.choice("OIISSSCX")
        rows.append(event(seq, kind, rng.choice(["c1", "c2", "c3"]), at(seq * 25), agent=rng.choice([None, "a", "b"]),
                          has_agent=kind == "O" or rng.random() < 0.6))
    periods, places = _walk(rows)
    seg = cases.segmented(events_df(spark, rows), materialize=True)
    got = histories.ownership_periods(seg).collect()
    assert sorted((r.open_seq, r.period, r.agent_email, ms(r.started_at_utc), ms(r.ended_at_utc)) for r in got) == periods
    assert all(r.held_seconds == (r.ended_at_utc and (r.ended_at_utc - r.started_at_utc).seconds) for r in got)
    texts = spark.createDataFrame([(r["seq"], f"text {r['seq']}", 2) for r in rows], "seq long, text string, attachments long")
    found = histories.transcripts(seg, texts).orderBy("seq").collect()
    assert [(r.seq, r.open_seq, r.turn, r.status, r.agent_email, r.text, r.after_close) for r in found] == places


def test_texts_of_messages(spark):
    """A small log made up for the test."""
    message = lambda uuid, **more: {"uuid": uuid, "status": "sent", "channel": "whatsapp", "contact": {"href": "c"}, **more}
    bodies = [{"event": "message_created", "payload": message("1", text=" Hi​ ", attachments=[{}, {}])},
              {"event": "message_created", "data": message("2", text=None)}, message("3", text="", attachments=[])]
    log = spark.createDataFrame([(i, at(i), json.dumps(b)) for i, b in enumerate(bodies)], "seq long, received_at timestamp, body string")
    found = ingest.message_texts(ingest.classified(log, keep_bodies="messages")).orderBy("seq").collect()
    assert [tuple(r) for r in found] == [(0, " Hi​ ", 2), (1, None, 0), (2, "", 0)]
    # The log need not keep the bodies for it, nor parse them twice.
    parsed = ingest.classified(log, texts={"text": "text"}, with_attachments=True)
    assert parsed.where("body IS NOT NULL").count() == 0
    assert ingest.message_texts(parsed).orderBy("seq").collect() == found
