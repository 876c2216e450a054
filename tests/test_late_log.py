"""Log files that come out of order, in parts and twice give the cases of the whole log."""

from __future__ import annotations

import os
import random

from caseledger.operators import cases, ingest
from caseledger.schemas import CASE_COLUMNS
from caseledger.sources.event_log import read_event_log, read_log_table
from caseledger.streaming import late_log
from tests.helpers import normalize_row


def _rows(df):
    return sorted((tuple(normalize_row(r.asDict())[c] for c in CASE_COLUMNS) for r in df.collect()), key=repr)


def _built(log):
    return _rows(cases.build_cases(ingest.ingest_events(ingest.classified(log))))


def test_any_order_of_files_gives_the_same_cases(spark, small_dir, out_dir):
    landing, root = os.path.join(out_dir, "landing"), os.path.join(out_dir, "run")
    os.makedirs(landing)
    log = read_log_table(spark, small_dir)
    lines = [r.value for r in log.selectExpr("to_json(struct(*), map('timestampFormat', \"yyyy-MM-dd'T'HH:mm:ss.SSSXXX\")) AS value").collect()]
    random.Random(9).shuffle(lines)

    def land(name, some):
        with open(os.path.join(landing, name), "w", encoding="utf-8") as f:
            f.write("\n".join(some))

    land("b.json", lines[600:])
    land("a.json", lines[300:650])
    got = late_log.run(spark, landing, root, max_files_per_trigger=1)
    assert _rows(got) == _built(read_event_log(spark, landing, "json").dropDuplicates(["seq"]))
    land("c.json", lines[:320])
    land("b-again.json", lines[600:])
    assert _rows(late_log.run(spark, landing, root)) == _built(log)


def test_bodies_are_parsed_before_rows_are_compared_and_kept(spark, small_dir, out_dir, monkeypatch):
    seen = []

    class Batch:
        def __init__(self, *_):
            pass

        def __call__(self, batch, batch_id):
            seen.append(batch.columns)
            batch.write.format("noop").mode("overwrite").save()

    landing = os.path.join(out_dir, "landing")
    read_log_table(spark, small_dir).limit(20).write.json(landing)
    monkeypatch.setattr(late_log, "LateBatch", Batch)
    monkeypatch.setattr(late_log, "case_table", lambda *_: None)
    late_log.run(spark, landing, os.path.join(out_dir, "run"))
    assert seen and all("body" not in columns for columns in seen)
