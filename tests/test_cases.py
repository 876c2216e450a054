"""Case reconstruction: scenarios, random logs against the sequential model, and a real log."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from caseledger import session
from caseledger.operators import cases, ingest
from caseledger.schemas import CASE_COLUMNS
from caseledger.settings import Settings
from caseledger.sources.event_log import read_log_table
from tests import case_model
from tests.helpers import at, event, events_df, ms, normalize_row


def _build(spark, rows, settings=None):
    df = cases.build_cases(events_df(spark, rows), settings or Settings())
    return sorted((r.asDict() for r in df.collect()), key=lambda r: r["open_seq"])


def test_open_reply_close(spark):
    rows = [
        event(1, "O", "c1", at(0), agent="a"),
        event(2, "I", "c1", at(10)),
        event(3, "S", "c1", at(70.9), agent="a"),
        event(4, "X", "c1", at(100), has_agent=False),
    ]
    (case,) = _build(spark, rows)
    assert case["first_response_seconds"] == 70
    assert case["duration_seconds"] == 100
    assert case["last_message_status"] == "sent"
    assert case["case_id"] == "c1::2024-01-10T12:00:00.000Z"
    assert case["is_closed"] and case["answered"]


def test_repeated_open_unassigns(spark):
    (case,) = _build(spark, [event(1, "O", "c2", at(0), agent="a"), event(2, "O", "c2", at(5), agent=None)])
    assert ms(case["opened_received_at_utc"]) == ms(at(0))
    assert case["assigned_user_email"] is None and case["assigned_at_utc"] is None


def test_inferred_then_opened(spark):
    rows = [
        event(1, "I", "c3", at(0), team=("", "")),
        event(2, "O", "c3", at(5), agent="a", team=("team-9", "Team 9")),
    ]
    (case,) = _build(spark, rows)
    assert case["case_id"].endswith("::inferred")
    assert ms(case["opened_received_at_utc"]) == ms(at(0))
    assert (case["team_uuid"], case["team_name"]) == ("team-9", "Team 9")
    assert ms(case["assigned_at_utc"]) == ms(at(5))


def test_inferred_team_defaults_separately(spark):
    (case,) = _build(spark, [event(1, "I", "c3b", at(0), team=("t-1", ""))])
    assert (case["team_uuid"], case["team_name"]) == ("t-1", "Sin equipo asignado")


def test_contact_update_same_agent_keeps_time(spark):
    rows = [event(1, "O", "c4", at(0), agent="a"), event(2, "I", "c4", at(5)), event(3, "C", "c4", at(10), agent="a")]
    (case,) = _build(spark, rows)
    assert case["assigned_user_email"] == "a" and ms(case["assigned_at_utc"]) == ms(at(0))


def test_message_null_agent_clears(spark):
    rows = [event(1, "O", "c5", at(0), agent="a"), event(2, "I", "c5", at(5), agent=None, has_agent=True)]
    (case,) = _build(spark, rows)
    assert case["assigned_user_email"] is None and case["assigned_at_utc"] is None


def test_late_replies_answer_closed_cases_newest_first(spark):
    rows = [
        event(1, "I", "q1", at(0)),
        event(2, "X", "q1", at(10), has_agent=False),
        event(3, "I", "q1", at(20)),
        event(4, "S", "q1", at(30), agent="a"),
        event(5, "S", "q1", at(40), agent="b"),
    ]
    first, second = _build(spark, rows)
    assert second["first_response_seconds"] == 10 and second["first_response_agent_email"] == "a"
    assert second["assigned_user_email"] == "b"
    assert first["first_response_seconds"] == 40 and first["first_response_agent_email"] == "b"
    assert first["assigned_user_email"] is None


def test_reply_without_agent_is_not_a_response(spark):
    (case,) = _build(spark, [event(1, "I", "q2", at(0), agent="a"), event(2, "S", "q2", at(5), has_agent=False)])
    assert not case["answered"] and case["last_message_status"] == "sent"


def test_no_opener_no_case(spark):
    rows = [event(1, "S", "n1", at(0), agent="a"), event(2, "C", "n1", at(1), agent="a"),
            event(3, "X", "n1", at(2), has_agent=False)]
    assert _build(spark, rows) == []


def test_same_millisecond_tie_keeps_first_arrival(spark):
    (case,) = _build(spark, [event(1, "I", "t1", at(0)), event(2, "S", "t1", at(0), agent="a")])
    assert case["first_response_seconds"] == 0 and case["last_message_status"] == "received"


@pytest.mark.parametrize("close_after, expected, duration", [
    (86400, True, 86400), (86399.999, False, 86399),
])
def test_abandonment_threshold(spark, close_after, expected, duration):
    rows = [event(1, "I", "ab", at(0)), event(2, "X", "ab", at(close_after), has_agent=False)]
    (case,) = _build(spark, rows)
    assert case["was_abandoned_24h"] is expected and case["duration_seconds"] == duration


def test_abandonment_without_messages_is_false(spark):
    (case,) = _build(spark, [event(1, "O", "ab2", at(0)), event(2, "X", "ab2", at(90000), has_agent=False)])
    assert case["was_abandoned_24h"] is False


def test_local_midnight(spark):
    rows = [event(1, "I", "lm", at(53999)), event(2, "S", "lm", at(54000), agent="a")]
    (case,) = _build(spark, rows)
    assert case["local_date"] == dt.date(2024, 1, 10) and case["first_response_seconds"] == 1


def test_responder_differs_from_owner(spark):
    rows = [event(1, "O", "f4", at(0), agent="a"), event(2, "S", "f4", at(5), agent="a"),
            event(3, "X", "f4", at(9), agent="b")]
    (case,) = _build(spark, rows)
    assert case["first_response_agent_email"] == "a" and case["assigned_user_email"] == "b"


def _random_log(rng: random.Random, n_conv: int, n_events: int, prefix: str) -> list[dict]:
    agents = [None, "a@x.test", "b@x.test", "A@x.test", ""]
    rows = []
    t = 0.0
    for seq in range(1, n_events + 1):
        t += rng.choice([0, 0, 0.001, 1, 30, 600, 3600, 90000])
        conv = f"{prefix}-{rng.randrange(n_conv)}"
        kind = rng.choices("OISCX", weights=[2, 5, 4, 1, 2])[0]
        agent = rng.choice(agents)
        has_agent = True if kind in ("O", "C") else rng.random() < 0.6
        if not has_agent and kind != "O":
            agent = None
        team = rng.choice([("t1", "T1"), ("t2", "T2"), ("", ""), None]) if kind in ("I", "S") else ("t3", "T3")
        # Only contact updates and closes carry an assignment time of their own.
        own_time = at(t - rng.choice([0, 5])) if kind in ("C", "X") else None
        rows.append(event(seq, kind, conv, at(t), agent=agent, has_agent=has_agent, team=team,
                          assignment_at=own_time))
    return rows


def _compare(actual_rows, expected: dict):
    actual = {r["open_seq"]: normalize_row(r) for r in actual_rows}
    exp = {k: normalize_row(v) for k, v in expected.items()}
    assert set(actual) == set(exp)
    for key in exp:
        a = {c: actual[key][c] for c in CASE_COLUMNS}
        e = {c: exp[key][c] for c in CASE_COLUMNS}
        assert a == e, key


def test_random_logs_match_sequential_model(spark):
    rows = []
    for seed in range(6):
        rows.extend(_random_log(random.Random(seed), n_conv=4, n_events=150, prefix=f"s{seed}"))
    for i, r in enumerate(sorted(rows, key=lambda r: (ms(r["received_at"]), r["seq"]))):
        r["seq"] = i + 1
    # One-hour slices spread each conversation over many scan slices.
    _compare(_build(spark, rows, Settings(scan_slice_seconds=3600, whole_conversation_events=0)), case_model.build_cases(rows))


def test_tiny_slices_match_one_slice(spark):
    rows = _random_log(random.Random(99), n_conv=3, n_events=200, prefix="sl")
    for i, r in enumerate(sorted(rows, key=lambda r: (ms(r["received_at"]), r["seq"]))):
        r["seq"] = i + 1
    fine = _build(spark, rows, Settings(scan_slice_seconds=1, whole_conversation_events=0))
    coarse = _build(spark, rows, Settings(scan_slice_seconds=10**9, whole_conversation_events=0))
    assert [normalize_row(r) for r in fine] == [normalize_row(r) for r in coarse]


def test_busy_and_quiet_conversations_match_sequential_model(spark):
    rows = _random_log(random.Random(5), n_conv=2, n_events=200, prefix="busy") + _random_log(
        random.Random(6), n_conv=3, n_events=40, prefix="quiet")
    for i, r in enumerate(sorted(rows, key=lambda r: (ms(r["received_at"]), r["seq"]))):
        r["seq"] = i + 1
    _compare(_build(spark, rows, Settings(scan_slice_seconds=3600, whole_conversation_events=50)), case_model.build_cases(rows))


def test_whole_events_are_shuffled_once_for_their_cases(spark, small_dir):
    events = ingest.ingest_events(ingest.classified(read_log_table(spark, small_dir)))
    plan = cases.segmented(session.stored(events))._jdf.queryExecution().optimizedPlan().toString()
    # A join by segment would send every event, with all its columns, a second time.
    assert "seg#" not in "".join(line for line in plan.splitlines() if "Join" in line), plan


def test_message_uuids_are_not_kept_with_the_cases(spark):
    events = events_df(spark, [event(1, "I", "c1", at(0)), event(2, "S", "c1", at(9), agent="a")])
    assert "message_uuid" in events.columns
    assert "message_uuid" not in cases.segmented(events).columns


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_real_log_matches_sequential_model(spark, data_root, folder):
    import os

    log = read_log_table(spark, os.path.join(data_root, folder))
    ev = ingest.ingest_events(ingest.classified(log))
    rows = [r.asDict() for r in ev.collect()]
    _compare([r.asDict() for r in cases.build_cases(ev).collect()], case_model.build_cases(rows))


def test_cases_from_published_events_equal_cases_from_the_log(spark, small_dir, out_dir):
    import os

    from caseledger.plans import log_jobs

    published = os.path.join(out_dir, "ingest")
    log_jobs.ingest_webhook_log(spark, small_dir, path=published)
    from_log = log_jobs.rebuilt_cases(spark, small_dir)
    from_events = log_jobs.rebuilt_cases(spark, small_dir, events_path=os.path.join(published, "events"))
    assert sorted(map(normalize_row, (r.asDict() for r in from_log.collect())), key=lambda r: r["open_seq"]) == \
        sorted(map(normalize_row, (r.asDict() for r in from_events.collect())), key=lambda r: r["open_seq"])


def test_opened_and_inferred_cases_partition_the_case_table(spark, small_dir):
    from caseledger.plans import log_jobs

    opened = {r["open_seq"] for r in log_jobs.opened_cases_job(spark, small_dir).collect()}
    inferred = {r["open_seq"] for r in log_jobs.inferred_cases_job(spark, small_dir).collect()}
    built = {r["open_seq"] for r in log_jobs.rebuilt_cases(spark, small_dir).collect()}
    assert not opened & inferred and opened | inferred == built


def test_close_times_need_no_scan_of_the_owners(spark, capsys):
    """The owner's changes are put in order only for callers that select the assignment time."""
    rows = [event(1, "O", "c1", at(0), agent="a"), event(2, "X", "c1", at(100), has_agent=False)]
    built = cases.case_rows(session.stored(cases.segmented(events_df(spark, rows))))
    built.select("open_seq", "assigned_at_utc").explain()
    assert "Window" in capsys.readouterr().out
    closes = built.select("open_seq", "duration_seconds")
    closes.explain()
    assert "Window" not in capsys.readouterr().out
    assert [tuple(r) for r in closes.collect()] == [(1, 100)]
