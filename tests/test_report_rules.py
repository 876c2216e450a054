"""Rounding, percentiles, ranking order and empty ranges of the reports."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from caseledger.functions.rounding import mean_2dp, pct
from caseledger.functions.timeutil import parse_date_range, parse_instant
from caseledger.operators.percentiles import grouped_percentiles
from caseledger.plans import reports
from caseledger.schemas import STORED_CASE


def _cases(spark, rows):
    base = {f.name: None for f in STORED_CASE.fields}
    full = []
    for r in rows:
        row = dict(base, answered=False, is_closed=False, team_uuid="t", team_name="T",
                   case_id=f"c{len(full)}", conversation_href="h",
                   opened_received_at_utc=dt.datetime(2024, 4, 10, 15), local_date=dt.date(2024, 4, 10),
                   updated_at=dt.datetime(2024, 4, 10, 15))
        row.update(r)
        full.append(tuple(row[f.name] for f in STORED_CASE.fields))
    return spark.createDataFrame(full, STORED_CASE)


def test_exact_percentage_rounding(spark):
    df = spark.createDataFrame([(201, 20000), (1, 3), (2, 3), (0, 0), (5, 8)], "a long, b long")
    got = [r[0] for r in df.select(pct(F.col("a"), F.col("b"))).collect()]
    assert got == [1.01, 33.33, 66.67, 0.0, 62.5]


def test_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (5, 200), (-5, 200)], "s long, n long")
    assert [r[0] for r in df.select(mean_2dp(F.col("s"), F.col("n"))).collect()] == [0.13, 0.03, -0.03]


def test_frt_stats_use_exact_interpolated_percentiles(spark):
    rows = [dict(answered=True, first_response_seconds=s, first_response_agent_email="a@x.test",
                 first_response_at_utc=dt.datetime(2024, 4, 10, 16)) for s in (10, 20, 30, 100)]
    (row,) = reports.frt_daily(_cases(spark, rows), "2024-04-10", "2024-04-10").collect()
    assert (row["avg_frt_seconds"], row["median_frt_seconds"], row["p90_frt_seconds"]) == (40.0, 25.0, 79.0)


def test_composite_score_example(spark):
    rows = []
    for i in range(120):
        rows.append(dict(
            assigned_user_email="ana@x.test",
            answered=i < 98,
            first_response_agent_email="ana@x.test" if i < 98 else None,
            first_response_seconds=(100 if i < 76 else 999) if i < 98 else None,
            is_closed=i < 95,
            last_message_status="received",
            last_inbound_at_utc=dt.datetime(2024, 4, 1) if 95 <= i < 97 else dt.datetime(2024, 4, 30),
        ))
    out = reports.agent_composite_ranking(_cases(spark, rows), "2024-04-10", "2024-04-10", max_seconds=300,
                                          as_of=dt.datetime(2024, 4, 30, 12, tzinfo=dt.timezone.utc)).collect()
    (row,) = out
    assert (row["pct_sla"], row["pct_resueltos"], row["pct_abandonados_24h"]) == (77.55, 79.17, 1.67)
    assert (row["puntos_cumplimiento_atencion"], row["puntos_resolucion_efectiva"], row["puntos_abandonos"]) == \
        (27.14, 19.79, 19.67)
    assert row["score_final"] == 66.6


def test_ranking_puts_agents_without_answers_last_ascending_first_descending(spark):
    rows = [dict(assigned_user_email="z@x.test"),
            dict(answered=True, first_response_seconds=50, first_response_agent_email="b@x.test"),
            dict(answered=True, first_response_seconds=10, first_response_agent_email="c@x.test")]
    cases = _cases(spark, rows)
    asc = [r["agent_email"] for r in reports.frt_agent_ranking(cases, "2024-04-10", "2024-04-10").collect()]
    desc = [r["agent_email"] for r in reports.frt_agent_ranking(cases, "2024-04-10", "2024-04-10", "desc").collect()]
    assert asc == ["c@x.test", "b@x.test", "z@x.test"]
    assert desc == ["z@x.test", "b@x.test", "c@x.test"]


def test_empty_range_summary_and_contact_hours(spark):
    cases = _cases(spark, [{}])
    (row,) = reports.attended_summary(cases, "2020-01-01", "2020-01-02").collect()
    assert tuple(row) == (0, 0, 0.0)
    hours = reports.contact_hours(cases, as_of=dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)).collect()
    assert len(hours) == 24 and {r["ranking_popularidad"] for r in hours} == {1}
    assert hours[7]["hora"] == "07:00" and all(r["pct_total"] == 0.0 for r in hours)


def test_date_range_rules():
    assert parse_date_range("2024-04-01", "2024-04-01") == (dt.date(2024, 4, 1), dt.date(2024, 4, 1))
    assert parse_date_range("2024-04-01T23:30:00-03:00", "2024-04-03")[0] == dt.date(2024, 4, 2)
    with pytest.raises(ValueError):
        parse_date_range("2024-04-02", "2024-04-01")
    with pytest.raises(ValueError):
        parse_date_range("yesterday", "2024-04-01")


def test_stale_cases_before_the_range_are_carried_in(spark):
    rows = [dict(local_date=dt.date(2024, 4, 1), last_message_status="received",
                 last_inbound_at_utc=dt.datetime(2024, 4, 1, 12), assigned_user_email="a@x.test"),
            dict(local_date=dt.date(2024, 4, 1), last_message_status="sent",
                 last_inbound_at_utc=dt.datetime(2024, 4, 1, 12))]
    out = reports.abandoned_live(_cases(spark, rows), "2024-04-10", "2024-04-12",
                                 as_of=dt.datetime(2024, 4, 12, tzinfo=dt.timezone.utc)).collect()
    assert [(r["dia"], r["casos_abiertos"], r["pct_abandonados_24h"]) for r in out] == [
        (dt.date(2024, 4, 1), 1, 100.0)]


def test_approximate_percentiles_stay_within_one_percent_rank_error(spark, data_root):
    import math
    import os
    from collections import defaultdict

    from caseledger.operators.filters import CONDITIONAL, agent_by
    from caseledger.sources import tables

    cases = tables.stored_cases(spark, os.path.join(data_root, "sf0.1"))
    approx = {(r["dia"], r["team_uuid"], r["team_name"], r["agent_email"]): r
              for r in reports.frt_percentiles_approx(cases, "2024-03-01", "2024-05-31").collect()}
    exact = {(r["dia"], r["team_uuid"], r["team_name"], r["agent_email"]): r
             for r in reports.frt_daily(cases, "2024-03-01", "2024-05-31").collect()}
    seconds = defaultdict(list)
    for r in cases.select("local_date", "team_uuid", "team_name", agent_by(CONDITIONAL).alias("a"), "answered",
                          "first_response_seconds").collect():
        if r["answered"] and r["first_response_seconds"] is not None:
            seconds[(r["local_date"], r["team_uuid"], r["team_name"], r["a"])].append(r["first_response_seconds"])
    assert set(approx) == set(exact)
    for key, row in approx.items():
        for col in ("casos_abiertos", "casos_respondidos", "avg_frt_seconds"):
            assert row[col] == exact[key][col]
        values = sorted(seconds.get(key, []))
        n = len(values)
        if n == 0:
            assert row["median_frt_seconds"] == 0 and row["p90_frt_seconds"] == 0
            continue
        for col, lo, hi in (("median_frt_seconds", 0.49, 0.51), ("p90_frt_seconds", 0.89, 0.91)):
            lo_rank = min(max(math.floor(lo * n), 1), n)
            hi_rank = min(max(math.ceil(hi * n), 1), n)
            assert values[lo_rank - 1] <= row[col] <= values[hi_rank - 1], (key, col)


def test_backfills_and_migration_are_idempotent(spark, medium_dir):
    from caseledger.operators import maintenance
    from caseledger.sources import tables

    stored = tables.stored_cases(spark, medium_dir)
    once = maintenance.backfill_abandonment(maintenance.backfill_response_agent(maintenance.backfill_assigned_at(stored)))
    twice = maintenance.backfill_abandonment(maintenance.backfill_response_agent(maintenance.backfill_assigned_at(once)))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    history = maintenance.migrate_case_history(tables.legacy_cases(spark, medium_dir), stored)
    again = maintenance.migrate_case_history(tables.legacy_cases(spark, medium_dir), history)
    assert sorted(map(tuple, history.collect())) == sorted(map(tuple, again.collect()))
    assert history.count() == history.select("case_id").distinct().count()


def test_export_replaces_folder_and_round_trips(spark, medium_dir, out_dir):
    import os

    from caseledger.plans import case_reports

    target = os.path.join(out_dir, "export")
    first = case_reports.export_attended_daily(spark, medium_dir, path=target).collect()
    second = case_reports.export_attended_daily(spark, medium_dir, path=target).collect()
    assert first == second
    report = case_reports.attended_daily_report(spark, medium_dir).collect()
    assert [(r["dia"].isoformat(), r[1], r[2], r[3]) for r in report] == [tuple(r) for r in second]


def test_only_iso_texts_are_instants(spark):
    texts = ["2024-05-03", "2024-05-03T01:02:03.456Z", "2024-05-03 01:02", "2024-05-03T01:02:03-03:00", "12:30", "2024-5-3",
             " 2024-05-03", "2024-05-03T01:02:03 Europe/Paris", "2024-13-01", "2024-05-03\n", None]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_instant(F.col("t")).cast("string")).collect()]
    assert found == ["2024-05-03 00:00:00", "2024-05-03 01:02:03.456", "2024-05-03 01:02:00", "2024-05-03 04:02:03", *[None] * 7]


def test_short_offsets_and_decimal_commas_are_instants(spark):
    texts = ["2024-05-03T12:30Z", "2024-05-03T12:30+03:00", "2024-05-03T12:30:00+03", "2024-05-03T12:30:00,123Z", "2024-05-03T12:30-0330",
             "2024-05-03 12:30:00.5-03", "2024-05-03-03", "2024-05-03T12", "2024-05-03T12:30:00,Z", "2024,05,03"]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_instant(F.col("t")).cast("string")).collect()]
    assert found == ["2024-05-03 12:30:00", "2024-05-03 09:30:00", "2024-05-03 09:30:00", "2024-05-03 12:30:00.123", "2024-05-03 16:00:00",
                     "2024-05-03 15:30:00.5", None, None, None, None]


def test_percentiles_from_counts(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, 0, rng.randrange(30), rng.randrange(20_000)])) for _ in range(3000)] + [("c", 5), ("d", None)]
    table = spark.createDataFrame(rows, "g string, v long").select(F.struct("g").alias("g"), "v")
    found = {r.g.g: r.percentiles for r in grouped_percentiles(table, "g", "v", [0.5, 0.9, 0.0, 1.0]).collect()}
    want = {r.g.g: r.q for r in table.groupBy("g").agg(F.percentile("v", F.array(*map(F.lit, [0.5, 0.9, 0.0, 1.0]))).alias("q")).where("q IS NOT NULL").collect()}
    assert set(found) == set(want) == {"a", "b", "c", None}
    assert all(found[g] == pytest.approx(want[g]) for g in want)


def test_closed_case_without_a_duration(spark):
    cases = _cases(spark, [{"is_closed": True}, {"is_closed": True, "duration_seconds": 60}, {}])
    day = ("2024-04-10", "2024-04-10")
    assert [r.conversaciones_cerradas for r in reports.duration_daily(cases, *day).collect()] == [2]
    for summary in (reports.duration_agent_summary, reports.duration_team_summary):
        assert [(r.conversaciones_cerradas, r.avg_duration_seconds) for r in summary(cases, *day).collect()] == [(1, 60.0)]
