"""The report suite over the case table.

Every report is a filter on the opening day (partition pruning), an
optional team/agent filter, one grouped aggregate with map-side partial
aggregation, and a sort of a result that is small by construction (days x
teams x agents, or agents). Shares and means are rounded exactly (see
:mod:`caseledger.functions.rounding`); percentiles are exact, except in
:func:`frt_percentiles_approx`, which bounds memory per group for very
large ranges.

Column names are the ones the dashboards read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseledger.functions.rounding import hundredths, mean_2dp, pct, round_2dp
from caseledger.functions.timeutil import local_day, local_hour, recent_range
from caseledger.operators.filters import (
    CONDITIONAL, OWNER, RESPONDER, agent_by, filter_date_range, filter_days, filter_team_agent, resolve_as_of,
)
from caseledger.functions.timeutil import parse_date_range
from caseledger.operators.percentiles import grouped_percentiles
from caseledger.settings import DEFAULTS, Settings

DTA_KEYS = ["dia", "team_uuid", "team_name", "agent_email"]


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _dta_order(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("dia").asc(), F.col("team_name").asc_nulls_last(),
                      F.col("agent_email").asc_nulls_last(), F.col("team_uuid").asc_nulls_last())


# ---------------------------------------------------------------------------
# Same-day attention
# ---------------------------------------------------------------------------


def attended_same_day(settings: Settings = DEFAULTS) -> Column:
    """Answered, with the first response on the local day the case opened."""
    return (
        F.coalesce(F.col("answered"), F.lit(False))
        & F.col("first_response_at_utc").isNotNull()
        & (local_day(F.col("first_response_at_utc"), settings.time_zone) == F.col("local_date"))
    )


def _attention_measures(settings: Settings) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("conversaciones_entrantes"),
        _count_if(attended_same_day(settings)).alias("conversaciones_atendidas_same_day"),
    ]


def _attention_pct(df: DataFrame) -> DataFrame:
    return df.withColumn("pct_atendidas", pct(F.col("conversaciones_atendidas_same_day"),
                                              F.col("conversaciones_entrantes")))


def attended_by_day(cases: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Same-day attention per opening day over already-filtered cases."""
    out = cases.groupBy(F.col("local_date").alias("dia")).agg(*_attention_measures(settings))
    return _attention_pct(out).orderBy("dia")


def attended_daily(cases: DataFrame, desde, hasta, settings: Settings = DEFAULTS) -> DataFrame:
    """Per opening day: cases, cases answered the day they opened, and that share."""
    return attended_by_day(filter_date_range(cases, desde, hasta), settings)


def attended_summary(cases: DataFrame, desde, hasta, settings: Settings = DEFAULTS) -> DataFrame:
    """Same-day attention over the whole range: always exactly one row."""
    out = filter_date_range(cases, desde, hasta).agg(*_attention_measures(settings))
    return _attention_pct(out)


def attended_by_team(cases: DataFrame, desde, hasta, settings: Settings = DEFAULTS) -> DataFrame:
    """Same-day attention per team (as stored, with the unknown-team defaults) and opening day."""
    df = filter_date_range(cases, desde, hasta)
    out = df.groupBy(
        F.coalesce(F.col("team_name"), F.lit(settings.unknown_team_name)).alias("team_name"),
        F.coalesce(F.col("team_uuid"), F.lit(settings.unknown_team_uuid)).alias("team_uuid"),
        F.col("local_date").alias("dia"),
    ).agg(*_attention_measures(settings))
    return _attention_pct(out).orderBy("team_name", "dia", "team_uuid")


def attended_with_annotations(cases: DataFrame, annotations: DataFrame, desde, hasta,
                              settings: Settings = DEFAULTS) -> DataFrame:
    """Same-day attention per day with that day's chart annotations alongside.

    Days with cases or annotations in range appear; the annotation lists are
    in id order. Both sides are one row per day before the join.
    """
    start, end = _range(desde, hasta)
    daily = filter_days(cases, start, end).groupBy(F.col("local_date").alias("dia")).agg(
        *_attention_measures(settings))
    notes = (
        filter_days(annotations, start, end, "fecha")
        .groupBy(F.col("fecha").alias("dia"))
        .agg(F.sort_array(F.collect_list(F.struct(F.col("id"), F.col("titulo")))).alias("_notes"))
    )
    out = daily.join(notes, "dia", "full")
    return out.select(
        "dia",
        F.coalesce(F.col("conversaciones_entrantes"), F.lit(0)).cast("long").alias("conversaciones_entrantes"),
        F.coalesce(F.col("conversaciones_atendidas_same_day"), F.lit(0)).cast("long")
        .alias("conversaciones_atendidas_same_day"),
        pct(F.coalesce(F.col("conversaciones_atendidas_same_day"), F.lit(0)),
            F.coalesce(F.col("conversaciones_entrantes"), F.lit(0))).alias("pct_atendidas"),
        F.coalesce(F.transform("_notes", lambda n: n["id"]), F.array().cast("array<bigint>")).alias("annotation_ids"),
        F.coalesce(F.transform("_notes", lambda n: n["titulo"]), F.array().cast("array<string>"))
        .alias("annotation_titles"),
    ).orderBy("dia")


def _range(desde, hasta) -> tuple[dt.date, dt.date]:
    return parse_date_range(desde, hasta)


# ---------------------------------------------------------------------------
# First-response time
# ---------------------------------------------------------------------------


def _frt_measures(exact: bool = True) -> list[Column]:
    answered = F.coalesce(F.col("answered"), F.lit(False))
    seconds = F.when(answered, F.col("first_response_seconds"))
    if exact:
        quantiles = F.percentile(seconds, F.array(F.lit(0.5), F.lit(0.9)))
    else:
        quantiles = F.percentile_approx(seconds, F.array(F.lit(0.5), F.lit(0.9)), F.lit(10000)).cast("array<double>")
    return [
        F.count(F.lit(1)).alias("casos_abiertos"),
        _count_if(answered).alias("casos_respondidos"),
        F.sum(seconds).alias("_frt_sum"),
        F.count(seconds).alias("_frt_n"),
        quantiles.alias("_frt_q"),
    ]


def _frt_finish(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("avg_frt_seconds", mean_2dp(F.col("_frt_sum"), F.col("_frt_n")))
        .withColumn("median_frt_seconds", round_2dp(F.col("_frt_q")[0]))
        .withColumn("p90_frt_seconds", round_2dp(F.col("_frt_q")[1]))
        .drop("_frt_sum", "_frt_n", "_frt_q")
    )


FRT_STATS = ["avg_frt_seconds", "median_frt_seconds", "p90_frt_seconds"]


def frt_by_day(cases: DataFrame, team=None, agent=None, exact: bool = True) -> DataFrame:
    df = filter_team_agent(cases, team, agent, CONDITIONAL)
    out = df.groupBy(F.col("local_date").alias("dia"), "team_uuid", "team_name",
                     agent_by(CONDITIONAL).alias("agent_email")).agg(*_frt_measures(exact))
    return _dta_order(_frt_finish(out)).select(*DTA_KEYS, "casos_abiertos", "casos_respondidos", *FRT_STATS)


def frt_daily(cases: DataFrame, desde, hasta, team=None, agent=None) -> DataFrame:
    """Per day, team and agent (responder if answered, else owner): cases, answered, FRT stats."""
    return frt_by_day(filter_date_range(cases, desde, hasta), team, agent)


def frt_percentiles_approx(cases: DataFrame, desde, hasta, team=None, agent=None) -> DataFrame:
    """As :func:`frt_daily` with approximate median and p90 (rank error well under 1 %).

    ``percentile_approx`` keeps a bounded sketch per group instead of every
    distinct value, for ranges too large for exact percentiles.
    """
    return frt_by_day(filter_date_range(cases, desde, hasta), team, agent, exact=False)


def frt_sla_by_day(cases: DataFrame, max_seconds: int, team=None, agent=None) -> DataFrame:
    _check_positive_int(max_seconds, "max_seconds")
    df = filter_team_agent(cases, team, agent, CONDITIONAL)
    answered = F.coalesce(F.col("answered"), F.lit(False))
    out = df.groupBy(F.col("local_date").alias("dia"), "team_uuid", "team_name",
                     agent_by(CONDITIONAL).alias("agent_email")).agg(
        _count_if(answered).alias("casos_respondidos"),
        _count_if(answered & (F.col("first_response_seconds") <= F.lit(max_seconds))).alias("casos_en_sla"),
    )
    out = out.withColumn("pct_sla", pct(F.col("casos_en_sla"), F.col("casos_respondidos")))
    return _dta_order(out).select(*DTA_KEYS, "casos_respondidos", "casos_en_sla", "pct_sla")


def frt_sla_daily(cases: DataFrame, desde, hasta, max_seconds: int, team=None, agent=None) -> DataFrame:
    """Share of answered cases whose first response came within ``max_seconds``, per day, team, agent."""
    return frt_sla_by_day(filter_date_range(cases, desde, hasta), max_seconds, team, agent)


def _check_positive_int(value, name: str) -> None:
    if isinstance(value, bool) or not isinstance(value, int) or value <= 0:
        raise ValueError(f"{name} must be a positive integer, not {value!r}")


def frt_by_agent(cases: DataFrame, desde, hasta, team=None) -> DataFrame:
    """FRT per responding agent (first-response agent, else owner), null agent kept."""
    df = filter_team_agent(filter_date_range(cases, desde, hasta), team, None)
    out = df.groupBy(agent_by(RESPONDER).alias("agent_email")).agg(*_frt_measures())
    return _frt_finish(out).orderBy(F.col("agent_email").asc_nulls_last()).select(
        "agent_email", "casos_abiertos", "casos_respondidos", *FRT_STATS)


def frt_agent_summary(cases: DataFrame, desde, hasta) -> DataFrame:
    """FRT per responding agent, all teams together."""
    return frt_by_agent(cases, desde, hasta, None)


def _per_team(cases: DataFrame, measures: list[Column], seconds: Column, percentiles: str) -> DataFrame:
    """Measures per team uuid and name, with the median and 90th percentile of ``seconds`` as ``percentiles``.

    A team can hold a large share of all cases, so its percentiles come from
    counts instead of a list of its values.
    """
    team = F.struct("team_uuid", "team_name").alias("team")
    ranked = grouped_percentiles(cases.select(team, seconds.alias("seconds")), "team", "seconds", [0.5, 0.9])
    return (cases.groupBy(team).agg(*measures).join(ranked.withColumnRenamed("percentiles", percentiles), "team", "left")
            .select("team.*", "*").drop("team"))


def frt_team_summary(cases: DataFrame, desde, hasta) -> DataFrame:
    """FRT per team uuid and name (a renamed team gives two rows)."""
    df = filter_date_range(cases, desde, hasta)
    out = _per_team(df, _frt_measures()[:-1], F.when(F.col("answered"), F.col("first_response_seconds")), "_frt_q")
    return _frt_finish(out).orderBy(F.col("team_name").asc_nulls_last(), F.col("team_uuid").asc_nulls_last()).select(
        "team_uuid", "team_name", "casos_abiertos", "casos_respondidos", *FRT_STATS)


def frt_agent_ranking(cases: DataFrame, desde, hasta, order: str = "asc", k: int = 10, team=None) -> DataFrame:
    """Top-k responding agents by rounded average FRT, then email.

    An agent with no answered case has no average: it ranks last ascending
    and first descending, and shows zeros.
    """
    if order not in ("asc", "desc"):
        raise ValueError(f"order must be asc or desc, not {order!r}")
    _check_k(k)
    df = filter_team_agent(filter_date_range(cases, desde, hasta), team, None)
    out = (
        df.where(agent_by(RESPONDER).isNotNull())
        .groupBy(agent_by(RESPONDER).alias("agent_email"))
        .agg(*_frt_measures())
        .withColumn("_avg_hundredths", F.when(F.col("_frt_n") > 0, hundredths(F.col("_frt_sum"), F.col("_frt_n"))))
    )
    key = F.col("_avg_hundredths").asc_nulls_last() if order == "asc" else F.col("_avg_hundredths").desc_nulls_first()
    top = out.orderBy(key, F.col("agent_email").asc()).limit(k)
    return _frt_finish(top).select("agent_email", "casos_respondidos", *FRT_STATS)


def _check_k(k: int) -> None:
    if isinstance(k, bool) or not isinstance(k, int) or not 1 <= k <= 100:
        raise ValueError(f"k must be an integer from 1 to 100, not {k!r}")


# ---------------------------------------------------------------------------
# Composite agent scorecard
# ---------------------------------------------------------------------------


def stale_at(as_of: dt.datetime, settings: Settings = DEFAULTS) -> Column:
    """Open, last message inbound, and that message at least the abandonment threshold old at ``as_of``."""
    return (
        ~F.col("is_closed")
        & F.coalesce(F.col("last_message_status") == "received", F.lit(False))
        & F.col("last_inbound_at_utc").isNotNull()
        & F.coalesce(
            F.lit(as_of) >= F.col("last_inbound_at_utc") + F.make_dt_interval(hours=F.lit(settings.abandonment_hours)),
            F.lit(False),
        )
    )


def agent_composite_ranking(cases: DataFrame, desde, hasta, max_seconds: int = 300, k: int = 100, team=None,
                            as_of=None, settings: Settings = DEFAULTS) -> DataFrame:
    """Weighted scorecard per agent of SLA attainment, resolution and live abandonment, top-k by score.

    SLA counts go to the responder when answered, else the owner; resolution
    and abandonment to the owner. The two aggregates meet in one full outer
    join on the agent (one row per agent on each side); missing parts count
    as zero and the null agent is dropped.
    """
    _check_positive_int(max_seconds, "max_seconds")
    _check_k(k)
    instant = resolve_as_of(as_of)
    df = filter_team_agent(filter_date_range(cases, desde, hasta), team, None)
    answered = F.coalesce(F.col("answered"), F.lit(False))
    sla = df.groupBy(agent_by(CONDITIONAL).alias("agent_email")).agg(
        _count_if(answered).alias("casos_respondidos"),
        _count_if(answered & (F.col("first_response_seconds") <= F.lit(max_seconds))).alias("casos_en_sla"),
    )
    owned = df.groupBy(agent_by(OWNER).alias("agent_email")).agg(
        F.count(F.lit(1)).alias("casos_abiertos_resueltos"),
        _count_if(F.col("is_closed")).alias("casos_resueltos"),
        _count_if(~F.col("is_closed")).alias("casos_abiertos_abandonados"),
        _count_if(stale_at(instant, settings)).alias("casos_abandonados_24h"),
    )
    merged = sla.where(F.col("agent_email").isNotNull()).join(
        owned.where(F.col("agent_email").isNotNull()), "agent_email", "full")
    counts = ["casos_respondidos", "casos_en_sla", "casos_abiertos_resueltos", "casos_resueltos",
              "casos_abiertos_abandonados", "casos_abandonados_24h"]
    merged = merged.select("agent_email", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    h_sla = F.when(F.col("casos_respondidos") > 0, hundredths(F.col("casos_en_sla"), F.col("casos_respondidos"), 100)
                   ).otherwise(0)
    h_res = F.when(F.col("casos_abiertos_resueltos") > 0,
                   hundredths(F.col("casos_resueltos"), F.col("casos_abiertos_resueltos"), 100)).otherwise(0)
    h_ab = F.when(F.col("casos_abiertos_resueltos") > 0,
                  hundredths(F.col("casos_abandonados_24h"), F.col("casos_abiertos_resueltos"), 100)).otherwise(0)
    scored = (
        merged.withColumn("_p", h_sla.cast("long"))
        .withColumn("_r", h_res.cast("long"))
        .withColumn("_a", h_ab.cast("long"))
        .withColumn("_q", F.greatest(F.lit(0), F.least(F.lit(10000), F.lit(10000) - F.col("_a"))).cast("long"))
        .withColumn("_score", _points(F.col("_p") * settings.weight_sla + F.col("_r") * settings.weight_resolution
                                      + F.col("_q") * settings.weight_abandonment))
    )
    top = scored.orderBy(F.col("_score").desc(), F.col("agent_email").asc()).limit(k)
    return top.select(
        "agent_email", "casos_respondidos", "casos_en_sla", (F.col("_p") / 100.0).alias("pct_sla"),
        "casos_abiertos_resueltos", "casos_resueltos", (F.col("_r") / 100.0).alias("pct_resueltos"),
        "casos_abiertos_abandonados", "casos_abandonados_24h", (F.col("_a") / 100.0).alias("pct_abandonados_24h"),
        (F.col("_q") / 100.0).alias("score_abandonos_invertido"),
        (_points(F.col("_p") * settings.weight_sla) / 100.0).alias("puntos_cumplimiento_atencion"),
        (_points(F.col("_r") * settings.weight_resolution) / 100.0).alias("puntos_resolucion_efectiva"),
        (_points(F.col("_q") * settings.weight_abandonment) / 100.0).alias("puntos_abandonos"),
        (F.col("_score") / 100.0).alias("score_final"),
    )


def _points(weighted: Column) -> Column:
    """Hundredths x weight-in-hundredths (units of 1e-4) rounded half up to hundredths."""
    return F.call_function("div", weighted + F.lit(50), F.lit(100)).cast("long")


# ---------------------------------------------------------------------------
# Duration, resolution, same-day close
# ---------------------------------------------------------------------------


def _duration_measures(timed_only: bool = False) -> list[Column]:
    """``timed_only`` counts the closed cases that have a duration; otherwise all closed cases count."""
    closed = F.coalesce(F.col("is_closed"), F.lit(False))
    seconds = F.when(closed, F.col("duration_seconds"))
    return [
        (F.count(seconds) if timed_only else _count_if(closed)).alias("conversaciones_cerradas"),
        F.sum(seconds).alias("_d_sum"),
        F.count(seconds).alias("_d_n"),
        F.percentile(seconds, F.array(F.lit(0.5), F.lit(0.9))).alias("_d_q"),
    ]


def _duration_finish(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("avg_duration_seconds", mean_2dp(F.col("_d_sum"), F.col("_d_n")))
        .withColumn("median_duration_seconds", round_2dp(F.col("_d_q")[0]))
        .withColumn("p90_duration_seconds", round_2dp(F.col("_d_q")[1]))
        .drop("_d_sum", "_d_n", "_d_q")
    )


DURATION_STATS = ["conversaciones_cerradas", "avg_duration_seconds", "median_duration_seconds", "p90_duration_seconds"]


def duration_daily(cases: DataFrame, desde, hasta, team=None, agent=None) -> DataFrame:
    """Per day, team and owner: closed cases and mean, median and p90 seconds to close."""
    df = filter_team_agent(filter_date_range(cases, desde, hasta), team, agent, OWNER)
    out = df.groupBy(F.col("local_date").alias("dia"), "team_uuid", "team_name",
                     agent_by(OWNER).alias("agent_email")).agg(*_duration_measures())
    return _dta_order(_duration_finish(out)).select(*DTA_KEYS, *DURATION_STATS)


def duration_agent_summary(cases: DataFrame, desde, hasta) -> DataFrame:
    """Duration stats per owner, the null owner kept."""
    df = filter_date_range(cases, desde, hasta)
    out = df.groupBy(agent_by(OWNER).alias("agent_email")).agg(*_duration_measures(timed_only=True))
    return _duration_finish(out).orderBy(F.col("agent_email").asc_nulls_last()).select("agent_email", *DURATION_STATS)


def duration_team_summary(cases: DataFrame, desde, hasta) -> DataFrame:
    """Duration stats per team uuid and name."""
    df = filter_date_range(cases, desde, hasta)
    out = _per_team(df, _duration_measures(timed_only=True)[:-1], F.when(F.col("is_closed"), F.col("duration_seconds")), "_d_q")
    return _duration_finish(out).orderBy(F.col("team_name").asc_nulls_last(), F.col("team_uuid").asc_nulls_last()
                                         ).select("team_uuid", "team_name", *DURATION_STATS)


def resolved_by_day(cases: DataFrame, team=None, agent=None) -> DataFrame:
    df = filter_team_agent(cases, team, agent, OWNER)
    out = df.groupBy(F.col("local_date").alias("dia"), "team_uuid", "team_name",
                     agent_by(OWNER).alias("agent_email")).agg(
        F.count(F.lit(1)).alias("casos_abiertos"),
        _count_if(F.col("is_closed")).alias("casos_resueltos"),
    )
    out = out.withColumn("pct_resueltos", pct(F.col("casos_resueltos"), F.col("casos_abiertos")))
    return _dta_order(out).select(*DTA_KEYS, "casos_abiertos", "casos_resueltos", "pct_resueltos")


def resolved_daily(cases: DataFrame, desde, hasta, team=None, agent=None) -> DataFrame:
    """Per day, team and owner: cases, cases closed (at any time), and that share."""
    return resolved_by_day(filter_date_range(cases, desde, hasta), team, agent)


def closed_same_day(cases: DataFrame, desde, hasta, team=None, agent=None, settings: Settings = DEFAULTS) -> DataFrame:
    """Per day, team and owner: cases, cases closed on the local day they opened, and that share."""
    df = filter_team_agent(filter_date_range(cases, desde, hasta), team, agent, OWNER)
    same_day = (
        F.coalesce(F.col("is_closed"), F.lit(False))
        & F.col("closed_received_at_utc").isNotNull()
        & (local_day(F.col("closed_received_at_utc"), settings.time_zone) == F.col("local_date"))
    )
    out = df.groupBy(F.col("local_date").alias("dia"), "team_uuid", "team_name",
                     agent_by(OWNER).alias("agent_email")).agg(
        F.count(F.lit(1)).alias("casos_abiertos"),
        _count_if(same_day).alias("casos_cerrados_mismo_dia"),
    )
    out = out.withColumn("pct_cerrados_mismo_dia", pct(F.col("casos_cerrados_mismo_dia"), F.col("casos_abiertos")))
    return _dta_order(out).select(*DTA_KEYS, "casos_abiertos", "casos_cerrados_mismo_dia", "pct_cerrados_mismo_dia")


# ---------------------------------------------------------------------------
# Abandonment, backlog, openings
# ---------------------------------------------------------------------------


def abandoned_live_days(cases: DataFrame, start: dt.date, end: dt.date, as_of=None, team=None, agent=None,
                        settings: Settings = DEFAULTS) -> DataFrame:
    instant = resolve_as_of(as_of)
    stale = stale_at(instant, settings)
    counted = (
        ~F.col("is_closed")
        & (F.col("local_date") <= F.lit(end))
        & ((F.col("local_date") >= F.lit(start)) | stale)
    )
    df = filter_team_agent(cases.where(counted), team, agent, OWNER)
    out = df.groupBy(F.col("local_date").alias("dia"), "team_uuid", "team_name",
                     agent_by(OWNER).alias("agent_email")).agg(
        F.count(F.lit(1)).alias("casos_abiertos"),
        _count_if(stale).alias("casos_abandonados_24h"),
    )
    out = out.withColumn("pct_abandonados_24h", pct(F.col("casos_abandonados_24h"), F.col("casos_abiertos")))
    return _dta_order(out).select(*DTA_KEYS, "casos_abiertos", "casos_abandonados_24h", "pct_abandonados_24h")


def abandoned_live(cases: DataFrame, desde, hasta, as_of=None, team=None, agent=None,
                   settings: Settings = DEFAULTS) -> DataFrame:
    """Still-open cases and those stale at ``as_of``, per day, team and owner.

    Counts open cases opened in range plus stale open cases opened before
    ``desde`` (shown on their own days, at 100 %). Only the upper bound can
    prune partitions.
    """
    start, end = _range(desde, hasta)
    return abandoned_live_days(cases, start, end, as_of, team, agent, settings)


def abandoned_history(cases: DataFrame, desde, hasta, as_of=None, team=None, agent=None,
                      settings: Settings = DEFAULTS) -> DataFrame:
    """Cases opened, and cases abandoned (closed with the stamp, or open and stale now), per day, team, owner."""
    instant = resolve_as_of(as_of)
    df = filter_team_agent(filter_date_range(cases, desde, hasta), team, agent, OWNER)
    abandoned = F.when(F.col("is_closed"), F.coalesce(F.col("was_abandoned_24h"), F.lit(False))).otherwise(
        stale_at(instant, settings))
    out = df.groupBy(F.col("local_date").alias("dia"), "team_uuid", "team_name",
                     agent_by(OWNER).alias("agent_email")).agg(
        F.count(F.lit(1)).alias("casos_abiertos"),
        _count_if(abandoned).alias("casos_abandonados_24h"),
    )
    return _dta_order(out).select(*DTA_KEYS, "casos_abiertos", "casos_abandonados_24h")


def pending_by_day(cases: DataFrame, team=None, agent=None) -> DataFrame:
    df = filter_team_agent(cases.where(~F.col("is_closed")), team, agent, OWNER)
    out = df.groupBy(F.col("local_date").alias("dia"), "team_uuid", "team_name",
                     agent_by(OWNER).alias("agent_email")).agg(F.count(F.lit(1)).alias("casos_pendientes"))
    return _dta_order(out).select(*DTA_KEYS, "casos_pendientes")


def pending_daily(cases: DataFrame, desde, hasta, team=None, agent=None) -> DataFrame:
    """Still-open cases per day, team and owner; groups with none are absent."""
    return pending_by_day(filter_date_range(cases, desde, hasta), team, agent)


def opened_by_day(cases: DataFrame, team=None, agent=None) -> DataFrame:
    df = filter_team_agent(cases, team, agent, OWNER)
    out = df.groupBy(F.col("local_date").alias("dia"), "team_uuid", "team_name",
                     agent_by(OWNER).alias("agent_email")).agg(F.count(F.lit(1)).alias("casos_abiertos"))
    return _dta_order(out).select(*DTA_KEYS, "casos_abiertos")


# ---------------------------------------------------------------------------
# Last 24 h / 48 h / 7 days, widened to whole local days
# ---------------------------------------------------------------------------


def _recent(cases: DataFrame, hours: int, as_of, settings: Settings) -> tuple[DataFrame, dt.date, dt.date]:
    start, end = recent_range(hours, resolve_as_of(as_of), settings.time_zone)
    return filter_days(cases, start, end), start, end


def opened_daily(cases: DataFrame, hours: int = 24, as_of=None, team=None, agent=None,
                 settings: Settings = DEFAULTS) -> DataFrame:
    """Cases opened per day, team and owner over the last ``hours``, widened to whole local days."""
    df, _, _ = _recent(cases, hours, as_of, settings)
    return opened_by_day(df, team, agent)


def attended_recent(cases: DataFrame, hours: int = 24, as_of=None, settings: Settings = DEFAULTS) -> DataFrame:
    """Same-day attention per day over the last ``hours``, widened to whole local days."""
    df, _, _ = _recent(cases, hours, as_of, settings)
    return attended_by_day(df, settings)


def frt_recent(cases: DataFrame, hours: int = 24, as_of=None, team=None, agent=None,
               settings: Settings = DEFAULTS) -> DataFrame:
    """FRT per day, team and agent over the last ``hours``."""
    df, _, _ = _recent(cases, hours, as_of, settings)
    return frt_by_day(df, team, agent)


def resolved_recent(cases: DataFrame, hours: int = 24, as_of=None, team=None, agent=None,
                    settings: Settings = DEFAULTS) -> DataFrame:
    """Share closed per day, team and owner over the last ``hours``."""
    df, _, _ = _recent(cases, hours, as_of, settings)
    return resolved_by_day(df, team, agent)


def pending_recent(cases: DataFrame, hours: int = 24, as_of=None, team=None, agent=None,
                   settings: Settings = DEFAULTS) -> DataFrame:
    """Still-open cases per day, team and owner over the last ``hours``."""
    df, _, _ = _recent(cases, hours, as_of, settings)
    return pending_by_day(df, team, agent)


def abandoned_live_recent(cases: DataFrame, hours: int = 24, as_of=None, team=None, agent=None,
                          settings: Settings = DEFAULTS) -> DataFrame:
    """:func:`abandoned_live` over the last ``hours``, with earlier stale cases carried in."""
    instant = resolve_as_of(as_of)
    start, end = recent_range(hours, instant, settings.time_zone)
    return abandoned_live_days(cases, start, end, instant, team, agent, settings)


# ---------------------------------------------------------------------------
# Backlog triage and team SLA
# ---------------------------------------------------------------------------


def open_case_snapshot(cases: DataFrame, as_of=None, settings: Settings = DEFAULTS) -> DataFrame:
    """Every case still open and opened by ``as_of``: owner, age in whole hours, last message, staleness.

    A per-row projection of the open cases (no shuffle); ordered oldest first
    by the caller if needed.
    """
    instant = resolve_as_of(as_of)
    age_seconds = F.unix_seconds(F.lit(instant).cast("timestamp")) - F.unix_seconds(F.col("opened_received_at_utc"))
    return cases.where(~F.col("is_closed") & (F.col("opened_received_at_utc") <= F.lit(instant))).select(
        "case_id", "conversation_href", "team_uuid", "team_name",
        agent_by(OWNER).alias("agent_email"),
        F.col("local_date").alias("dia"),
        "opened_received_at_utc",
        F.call_function("div", age_seconds, F.lit(3600)).cast("long").alias("age_hours"),
        "last_message_status", "last_inbound_at_utc",
        stale_at(instant, settings).alias("stale_24h"),
    )


def frt_sla_by_team(cases: DataFrame, desde, hasta, max_seconds: int) -> DataFrame:
    """Share of answered cases whose first response came within ``max_seconds``, per team over the range."""
    _check_positive_int(max_seconds, "max_seconds")
    answered = F.coalesce(F.col("answered"), F.lit(False))
    out = filter_date_range(cases, desde, hasta).groupBy("team_uuid", "team_name").agg(
        _count_if(answered).alias("casos_respondidos"),
        _count_if(answered & (F.col("first_response_seconds") <= F.lit(max_seconds))).alias("casos_en_sla"),
    )
    return out.withColumn("pct_sla", pct(F.col("casos_en_sla"), F.col("casos_respondidos"))).orderBy(
        F.col("team_name").asc_nulls_last(), F.col("team_uuid").asc_nulls_last())


# ---------------------------------------------------------------------------
# Contact hours
# ---------------------------------------------------------------------------


def contact_hours(cases: DataFrame, as_of=None, settings: Settings = DEFAULTS) -> DataFrame:
    """Cases opened in the 7 days before ``as_of``, by local hour of day: always 24 rows.

    Cases are counted per hour first (a partial aggregate), so the 24-row
    hour series joins 24 counts, never the raw cases.
    """
    instant = resolve_as_of(as_of)
    opened = F.coalesce(F.col("opened_received_at_utc"), F.col("opened_payload_created_at_utc"))
    since = F.lit(instant) - F.make_dt_interval(days=F.lit(7))
    received = F.col("opened_received_at_utc")
    # Written per column, so that the scan skips older cases.
    lately = (received >= since) | (received.isNull() & (F.col("opened_payload_created_at_utc") >= since))
    counts = (
        cases.where(lately)
        .groupBy(local_hour(opened, settings.time_zone).cast("long").alias("hora_del_dia"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    spark = cases.sparkSession
    hours = spark.range(0, 24).select(F.col("id").alias("hora_del_dia"))
    joined = hours.join(F.broadcast(counts), "hora_del_dia", "left").select(
        "hora_del_dia", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("conversaciones_abiertas"))
    total = F.sum("conversaciones_abiertas").over(Window.partitionBy(F.lit(0)))
    ranked = joined.select(
        "hora_del_dia",
        F.format_string("%02d:00", F.col("hora_del_dia").cast("int")).alias("hora"),
        "conversaciones_abiertas",
        pct(F.col("conversaciones_abiertas"), total).alias("pct_total"),
        F.dense_rank().over(Window.partitionBy(F.lit(0)).orderBy(F.col("conversaciones_abiertas").desc()))
        .cast("long").alias("ranking_popularidad"),
    )
    return ranked.orderBy("hora_del_dia")


# ---------------------------------------------------------------------------
# Case flow
# ---------------------------------------------------------------------------


def case_reopen_rate(cases: DataFrame, desde, hasta) -> DataFrame:
    """Per opening day and team: closed cases, and those whose conversation opened another within 24 hours of the close.

    Openings are matched by conversation and day-long time slot, each close
    looking into its own slot and the next, so a busy conversation is spread
    over its days.
    """
    day = 86_400
    slot = lambda column: F.floor(F.unix_seconds(column) / day)
    closed = filter_date_range(cases, desde, hasta).where("is_closed").select(
        "case_id", "conversation_href", "closed_received_at_utc", F.col("local_date").alias("dia"), "team_uuid", "team_name")
    looks = closed.where("closed_received_at_utc IS NOT NULL").select(
        "case_id", "conversation_href", "closed_received_at_utc",
        F.explode(F.array(slot("closed_received_at_utc"), slot("closed_received_at_utc") + 1)).alias("slot"))
    opened = cases.select(F.col("case_id").alias("next_id"), "conversation_href", F.col("opened_received_at_utc").alias("next_at"),
                          slot("opened_received_at_utc").alias("slot"))
    soon = ((F.col("next_id") != F.col("case_id")) & (F.col("next_at") >= F.col("closed_received_at_utc"))
            & (F.col("next_at") <= F.col("closed_received_at_utc") + F.expr("INTERVAL 24 HOURS")))
    reopened = looks.join(opened, ["conversation_href", "slot"]).where(soon).select("case_id").distinct()
    marked = closed.join(reopened.withColumn("reopened", F.lit(True)), "case_id", "left")
    out = marked.groupBy("dia", "team_uuid", "team_name").agg(
        F.count(F.lit(1)).alias("casos_cerrados"), F.count("reopened").alias("casos_reabiertos"))
    return out.withColumn("pct_reabiertos", pct(F.col("casos_reabiertos"), F.col("casos_cerrados"))).orderBy("dia", "team_name", "team_uuid")


def backlog_trend(cases: DataFrame, desde, hasta, settings: Settings = DEFAULTS) -> DataFrame:
    """Per day and team: cases opened, cases closed and cases still open when the day ends.

    Cases are first counted per team and day; only these counts are summed up
    over the days.
    """
    first, last = parse_date_range(desde, hasta)
    closing = F.when(F.col("is_closed"), local_day(F.col("closed_received_at_utc"), settings.time_zone))
    day = F.col("local_date")
    none = F.lit(0).cast("long")
    waits = ~F.col("is_closed") | (closing > day)  # otherwise it never ends a day open
    event = lambda when, opened, closed, change: F.struct(
        when.alias("dia"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"), change.alias("change"))
    events = cases.select("team_uuid", "team_name", F.explode(F.array(
        event(day, 1, 0, F.when(waits, 1).otherwise(0)),
        event(closing, 0, 1, F.when(waits, -1).otherwise(0)))).alias("e")).select("team_uuid", "team_name", "e.*").where("dia IS NOT NULL")
    daily = events.groupBy("team_uuid", "team_name", "dia").agg(*(F.sum(c).alias(c) for c in ("opened", "closed", "change")))
    calendar = daily.select("team_uuid", "team_name").distinct().select(
        "team_uuid", "team_name", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("dia"), none.alias("opened"),
        none.alias("closed"), none.alias("change"))
    summed = daily.union(calendar).groupBy("team_uuid", "team_name", "dia").agg(
        F.sum("opened").alias("casos_abiertos"), F.sum("closed").alias("casos_cerrados"), F.sum("change").alias("change"))
    so_far = Window.partitionBy("team_uuid", "team_name").orderBy("dia")
    return (summed.withColumn("casos_pendientes", F.sum("change").over(so_far))
            .where(F.col("dia").between(F.lit(first), F.lit(last))
                   & (F.greatest("casos_abiertos", "casos_cerrados", "casos_pendientes") > 0))
            .select("dia", "team_uuid", "team_name", "casos_abiertos", "casos_cerrados", "casos_pendientes")
            .orderBy("dia", "team_name", "team_uuid"))


def agent_hourly_load(cases: DataFrame, desde, hasta, settings: Settings = DEFAULTS) -> DataFrame:
    """Per agent and local hour of a range: owned cases open in that hour, and first responses given.

    A case counts from the hour it opened through the hour it closed. Only the
    hours where an agent's number of open cases changes are summed up; they are
    filled in between afterwards, so a case open for weeks costs two rows.
    """
    first, last = parse_date_range(desde, hasta)
    epoch = dt.date(1970, 1, 1)
    start, end = (first - epoch).days * 24, (last - epoch).days * 24 + 23
    hour_no = lambda at: F.floor(F.unix_seconds(F.from_utc_timestamp(at, settings.time_zone)) / 3600)
    opened = hour_no(F.col("opened_received_at_utc"))
    closed = F.when(~F.col("is_closed"), F.lit(end)).otherwise(F.coalesce(hour_no(F.col("closed_received_at_utc")), opened))
    spans = cases.select(F.col("assigned_user_email").alias("agent_email"), F.greatest(opened, F.lit(start)).alias("a"),
                         F.least(closed, F.lit(end)).alias("b")).where("agent_email IS NOT NULL AND a <= b")
    changes = spans.select("agent_email", F.explode(F.array(
        F.struct(F.col("a").alias("h"), F.lit(1).alias("change")),
        F.struct((F.col("b") + 1).alias("h"), F.lit(-1).alias("change")))).alias("e")).groupBy(
        "agent_email", F.col("e.h").alias("h")).agg(F.sum("e.change").alias("change"))
    by_hour = Window.partitionBy("agent_email").orderBy("h")
    open_cases = (
        changes.select("agent_email", "h", F.sum("change").over(by_hour).alias("n"), F.lead("h").over(by_hour).alias("next"))
        .where("n > 0")
        .select("agent_email", F.explode(F.sequence("h", F.col("next") - 1)).alias("h"), "n", F.lit(0).cast("long").alias("r"))
    )
    responses = (
        cases.where("answered")
        .select(F.coalesce("first_response_agent_email", "assigned_user_email").alias("agent_email"),
                hour_no(F.col("first_response_at_utc")).alias("h"))
        .where(F.col("agent_email").isNotNull() & F.col("h").between(start, end))
        .groupBy("agent_email", "h").agg(F.lit(0).cast("long").alias("n"), F.count(F.lit(1)).alias("r"))
    )
    return (
        open_cases.unionByName(responses).groupBy("agent_email", "h")
        .agg(F.sum("n").alias("casos_en_curso"), F.sum("r").alias("primeras_respuestas"))
        .select("agent_email", F.date_from_unix_date(F.floor(F.col("h") / 24).cast("int")).alias("dia"),
                F.pmod(F.col("h"), F.lit(24)).cast("long").alias("hora_del_dia"), "casos_en_curso", "primeras_respuestas")
        .orderBy("agent_email", "dia", "hora_del_dia")
    )
