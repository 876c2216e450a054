"""Streaming equals batch, for any split into micro-batches and across a restart."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from caseledger.operators import ingest
from caseledger.sources.event_log import read_event_log, read_log_table
from caseledger.session import cut_lineage
from tests.helpers import at, normalize_row


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(normalize_row(r.asDict())[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((x is None, repr(x)) for x in t))


def _land(log_table: str, folder: str, parts: int, first: int, last: int) -> None:
    """Write slices ``first..last-1`` of ``parts`` seq-ordered slices of the log as separate files."""
    table = pq.read_table(log_table).sort_by("seq")
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in range(first, last):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(folder, f"log-{i:03d}.parquet"))


def test_json_and_parquet_landings_read_the_same(spark, small_dir, out_dir):
    from caseledger.sources.event_log import write_event_log_json

    log = read_log_table(spark, small_dir)
    write_event_log_json(log, os.path.join(out_dir, "json"))
    back = read_event_log(spark, os.path.join(out_dir, "json"), "json")
    assert _rows(back) == _rows(log)


def _log(spark, rows, path):
    spark.createDataFrame([(seq, dt.datetime(2024, 5, 1, 12, 0, seq), body) for seq, body in rows],
                          "seq long, received_at timestamp, body string").coalesce(1).write.mode("append").parquet(path)


def test_a_stream_with_enough_splits_is_not_shuffled_before_parsing(spark, small_dir, out_dir, capsys):
    from caseledger.sources.event_log import normalize_log, stream_event_log, waiting_log

    few, many = os.path.join(out_dir, "few"), os.path.join(out_dir, "many")
    log = read_log_table(spark, small_dir)
    log.coalesce(1).write.parquet(few)
    # Files are read together up to 4 MB each, counted with the cost of opening one.
    log.repartition(4 * spark.sparkContext.defaultParallelism).write.parquet(many)
    assert not ingest.enough_splits(waiting_log(spark, few)) and ingest.enough_splits(waiting_log(spark, many))
    ingest.classify(normalize_log(stream_event_log(spark, many)), is_spread=True).select("seq", "kind").explain()
    assert "Exchange" not in capsys.readouterr().out
