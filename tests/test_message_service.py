"""Reply waits, delivery notices and erased contacts, on hand-worked logs and against sequential models."""

from __future__ import annotations

import json
import statistics
from collections import defaultdict

from caseledger.operators import ingest
from caseledger.plans import log_jobs
from tests.helpers import at, event


def _log(spark, bodies):
    rows = [(i + 1, at(i), json.dumps(b)) for i, b in enumerate(bodies)]
    return ingest.classified(spark.createDataFrame(rows, "seq long, received_at timestamp, body string"))


def _message(uuid, status="sent", contact="k-1"):
    return {"event": "message_created", "payload": {
        "uuid": uuid, "status": status, "channel": "whatsapp",
        "contact": {"uuid": contact, "href": "c-1", "team": {"uuid": "t-1", "name": "Team 1"}}}}


def _notice(kind, uuid, status=None):
    return {"event": kind, "payload": {"uuid": uuid, "status": status}}


def test_messages_before_a_deletion_are_erased(spark):
    no_contact = _message("m-6")
    del no_contact["payload"]["contact"]["uuid"]
    cl = ingest.classified(spark.createDataFrame(
        [(i + 1, at(i), json.dumps(b)) for i, b in enumerate([
            _message("m-1"), _message("m-2", contact="k-2"), _notice("contact_deleted", "k-1"), _message("m-1"),
            _message("m-3"), no_contact, _notice("contact_deleted", "k-9"), _notice("contact_deleted", None)])],
        "seq long, received_at timestamp, body string"), keep_bodies="messages")
    kept = ingest.archive_without_deleted_contacts(cl)
    assert sorted(r["uuid"] for r in kept.collect()) == ["m-2", "m-3", "m-6"]
    assert kept.columns == ingest.archive_messages(cl).columns


def test_purged_archive_holds_the_other_rows_unchanged(spark, medium_dir):
    cl = log_jobs.classified_log(spark, medium_dir, keep_bodies="messages")
    whole = {tuple(r) for r in ingest.archive_messages(cl).collect()}
    purged = {tuple(r) for r in log_jobs.purge_deleted_contacts_job(spark, medium_dir).collect()}
    assert purged <= whole
    deleted = defaultdict(int)
    for r in ingest.platform_notices(cl).where("event = 'contact_deleted'").collect():
        deleted[r["subject_uuid"]] = max(deleted[r["subject_uuid"]], r["seq"])
    contacts = {r["message_uuid"]: r for r in ingest.deduplicated(cl).where("NOT is_repeat").collect()}
    assert {r[0] for r in whole - purged} == {
        u for u, r in contacts.items() if u and r["contact_uuid"] and deleted[r["contact_uuid"]] > r["seq"]}
