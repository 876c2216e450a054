"""Customers and their frequent messages, on hand-worked logs and against plain walks over the events."""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter, defaultdict

from caseledger.operators import cases, customers, ingest
from caseledger.plans import log_jobs
from tests.helpers import at, ms

TEXTS = {"contact_name": "c_name", "contact_phone": "c_phone", "text": "text"}


def _events(spark, bodies):
    rows = [(i + 1, at(i), json.dumps(b)) for i, b in enumerate(bodies)]
    log = spark.createDataFrame(rows, "seq long, received_at timestamp, body string")
    return ingest.ingest_events(ingest.classified(log, texts=TEXTS), "contact_uuid", *TEXTS)


def _message(message, href, status="received", text=None, **contact):
    return {"event": "message_created", "payload": {
        "uuid": message, "status": status, "channel": "whatsapp", "text": text, "contact": {"href": href, **contact}}}


def test_keys_that_share_contacts_are_one_customer(spark):
    # Invented people and numbers.
    events = _events(spark, [
        _message("m-1", "h-3", uuid="k-1", name="Ana", phoneNumber="1"),
        _message("m-2", "h-2", uuid="k-1", name="", phoneNumber="2"),
        {"event": "contact_updated", "payload": {"uuid": "k-2", "href": "h-2", "assignedUser": None}},
        _message("m-3", "h-1", status="sent", uuid="k-2", name="Ana B."),
        _message("m-4", "h-9", uuid="", name="Ana"), _message("m-5", "h-8", name="Ana"),
        {"event": "conversation_closed", "payload": {"href": "h-7", "source": "whatsapp"}},
        _message("m-6", "h-3", uuid="k-1"),
    ])
    keys = customers.customer_keys(events)
    assert {tuple(r) for r in keys.collect()} == {
        ("h-1", "h-1"), ("h-2", "h-1"), ("h-3", "h-1"), ("h-7", "h-7"), ("h-8", "h-8"), ("h-9", "h-9")}
    found = {r[0]: tuple(r)[1:5] + tuple(r)[7:] for r in customers.customer_directory(events, keys).collect()}
    assert found == {"h-1": (3, 3, 1, 2, "Ana B.", "2"), "h-7": (1, 0, 0, 0, None, None),
                     "h-8": (1, 1, 0, 1, "Ana", None), "h-9": (1, 1, 0, 1, "Ana", None)}


def test_directory_matches_a_walk_over_the_log(spark, medium_dir, out_dir):
    cl = log_jobs.classified_log(spark, medium_dir, texts=TEXTS)
    events = ingest.ingest_events(cl, "contact_uuid", *TEXTS).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in events:
        a = find(("key", r["conversation_href"]))
        if r["contact_uuid"]:
            parent[find(("uuid", r["contact_uuid"]))] = a
    groups = defaultdict(list)
    for r in events:
        groups[find(("key", r["conversation_href"]))].append(r)
    opened = Counter(r[0] for r in cases.build_cases(ingest.ingest_events(cl)).select("conversation_href").collect())
    want = set()
    for rows in groups.values():
        keys = {r["conversation_href"] for r in rows}
        messages = sorted((r for r in rows if r["kind"] in "IS"), key=lambda r: -r["seq"])
        times = [ms(r["received_at"]) for r in rows]
        want.add((min(keys), len(keys), sum(r["kind"] == "I" for r in rows), sum(r["kind"] == "S" for r in rows),
                  sum(opened[k] for k in keys), min(times), max(times),
                  *[next((r[c] for r in messages if r[c]), None) for c in ("contact_name", "contact_phone")]))
    got = log_jobs.customer_directory_job(spark, medium_dir, path=out_dir)
    assert {tuple(ms(v) for v in r) for r in got.collect()} == want
    assert spark.read.parquet(f"{out_dir}/keys").count() == len({r["conversation_href"] for r in events})


def test_wordings_ignore_what_readers_do_not_see(spark):
    texts = ["Café  YA", " cafe\u0301\u200b\n\u00a0ya\ufeff", "cafe ya", "\u200d \u2060", "", None, "\U0001f600"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(customers.wording(df["t"])).collect()]
    assert got == ["café ya", "café ya", "cafe ya", None, None, None, "\U0001f600"]


def test_usual_reply_on_a_hand_worked_log(spark):
    events = _events(spark, [
        _message("m-1", "a", text="Hola"), _message("m-2", "a", text="hola "), _message("m-3", "a", "sent", "Dos"),
        _message("m-4", "b", text="HOLA"), _message("m-5", "b", "sent", "uno"), _message("m-6", "b", text="hola"),
        _message("m-7", "c", text="hola"), _message("m-8", "c", "sent", "UNO"),
        _message("m-9", "b", "sent", " "), _message("m-10", "b", "sent", "tres"),
        _message("m-11", "c", text="gracias"), _message("m-12", "c", text=None),
    ])
    got = {tuple(r) for r in customers.frequent_messages(events).collect()}
    assert got == {(1, "Hola", 5, 3, 4, "Dos"), (11, "gracias", 1, 1, 0, None)}


def test_frequent_messages_match_a_walk_over_the_log(spark, medium_dir):
    def key(text):
        text = re.sub("[\u200b-\u200d\u2060\ufeff]", "", unicodedata.normalize("NFC", text or ""))
        return " ".join(text.lower().split())

    cl = log_jobs.classified_log(spark, medium_dir, texts=TEXTS)
    rows = sorted(ingest.ingest_events(cl, "text").where("kind IN ('I', 'S')").collect(), key=lambda r: -r["seq"])
    next_sent, uses = {}, defaultdict(list)
    for r in rows:
        if r["kind"] == "S":
            next_sent[r["conversation_href"]] = r
        elif key(r["text"]):
            uses[key(r["text"])].append((r, next_sent.get(r["conversation_href"])))
    want = set()
    for found in uses.values():
        replies = defaultdict(list)
        for _, s in found:
            if s and key(s["text"]):
                replies[key(s["text"])].append(s)
        usual = max(replies.values(), key=lambda ss: (len(ss), -min(s["seq"] for s in ss)), default=None)
        first = min((r for r, _ in found), key=lambda r: r["seq"])
        want.add((first["seq"], first["text"], len(found), len({r["conversation_href"] for r, _ in found}),
                  sum(map(len, replies.values())), min(usual, key=lambda s: s["seq"])["text"] if usual else None))
    assert {tuple(r) for r in log_jobs.frequent_messages_job(spark, medium_dir).collect()} == want
