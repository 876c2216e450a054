"""Cases from log files that arrive late, out of order or twice.

Rows belong where their ``seq`` puts them, however late they come. So what an
early row settled can change: an older delivery of a message takes the place of
the one that counted so far, and a conversation's cases are cut anew. Each
batch therefore corrects three tables:

* **uuids**: which row each message counts from, in buckets of uuids;
* **events**: the accepted events, in buckets of conversations;
* **cases**: the case table, in the same buckets.

Only buckets that a batch touches are read and written, and only the
conversations that gained or lost an event are rebuilt, by the batch operators.
A keyed state drops rows whose ``seq`` has come before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseledger import session
from caseledger.operators import cases, ingest
from caseledger.schemas import CASE, EVENT, EVENT_COLUMNS, LONG, TEXT, columns
from caseledger.settings import DEFAULTS, Settings
from caseledger.sources.event_log import normalize_log, stream_event_log, waiting_log
from caseledger.streaming.store import BatchStore

_BUCKET = T.StructField("bucket", T.IntegerType())
EVENTS = T.StructType([*EVENT.fields, _BUCKET])
CASES = T.StructType([*CASE.fields, _BUCKET])
UUIDS = T.StructType([*columns(message_uuid=TEXT, seq=LONG, conversation_href=TEXT).fields, _BUCKET])


class LateBatch:
    """``foreachBatch`` handler: puts new log rows in their places and corrects the cases they touch."""

    def __init__(self, root: str, settings: Settings = DEFAULTS):
        self.store = BatchStore(root, "late")
        self.settings = settings

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        session.prepare(spark)
        before = self.store.last_commit(spark, batch_id)
        buckets = before.get("buckets", self.settings.state_buckets)
        bucket_of = lambda column: F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int").alias("bucket")
        parts = {}

        def touched(rows: DataFrame) -> list[int]:
            return [r.bucket for r in rows.select("bucket").distinct().collect()]

        # Run once: the state of seen rows belongs to this batch.
        new = session.stored(ingest.ingest_events(session.stored(batch)))
        messages = new.where("message_uuid IS NOT NULL").select("message_uuid", "seq", "conversation_href", bucket_of("message_uuid"))
        in_uuids = touched(messages)
        known = self.store.current(spark, before, "uuids", UUIDS, "bucket", in_uuids)
        met = session.stored(messages.join(
            known.select("message_uuid", F.struct("seq", "conversation_href").alias("old")), "message_uuid", "left"))
        repeats = met.where("old.seq < seq").select("seq")
        counting = met.where("old IS NULL OR seq < old.seq")
        replaced = counting.where("old IS NOT NULL").select("old.*")
        parts["uuids"] = self.store.replace(
            known.join(counting.select("message_uuid"), "message_uuid", "left_anti").unionByName(counting.drop("old")),
            "uuids", batch_id, "bucket", in_uuids)

        accepted = new.join(repeats, "seq", "left_anti").select(*EVENT_COLUMNS)
        changed = session.stored(accepted.select("conversation_href").union(replaced.select("conversation_href")).distinct()
                                      .select("conversation_href", bucket_of("conversation_href")))
        in_events = touched(changed)
        stored = self.store.current(spark, before, "events", EVENTS, "bucket", in_events)
        events = stored.join(replaced.select("seq"), "seq", "left_anti").unionByName(accepted.select("*", bucket_of("conversation_href")))
        parts["events"] = self.store.replace(events, "events", batch_id, "bucket", in_events)

        changed = changed.select("conversation_href")
        events = self.store.current(spark, {"parts": parts}, "events", EVENT, "bucket", in_events)
        rebuilt = cases.build_cases(events.join(changed, "conversation_href", "left_semi"), self.settings, materialize=True)
        others = self.store.current(spark, before, "cases", CASES, "bucket", in_events).join(changed, "conversation_href", "left_anti")
        parts["cases"] = self.store.replace(others.unionByName(rebuilt.select("*", bucket_of("conversation_href"))),
                                            "cases", batch_id, "bucket", in_events)
        self.store.commit(spark, batch_id, before, parts, buckets=buckets)


def run(spark: SparkSession, log_dir: str, root: str | None = None, fmt: str = "json", max_files_per_trigger: int | None = None,
        settings: Settings = DEFAULTS) -> DataFrame:
    """Read every new file in ``log_dir`` (JSON lines, or Parquet), then return the case table of all rows so far.

    The same ``root`` again goes on from where it stopped.
    """
    session.prepare(spark)
    root = (root or session.scratch_path(spark, "late-log")).rstrip("/")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    log = normalize_log(stream_event_log(spark, log_dir, fmt, max_files_per_trigger=max_files_per_trigger))
    is_spread = not max_files_per_trigger and ingest.enough_splits(waiting_log(spark, log_dir, fmt))
    # Bodies are parsed where they are read, so that only the events' columns are shuffled and kept.
    events = (ingest.classified(log, settings, materialize=False, is_spread=is_spread)
              .select(*EVENT_COLUMNS, "kept", "stage_outcome").dropDuplicates(["seq"]))
    (events.writeStream.foreachBatch(LateBatch(root, settings)).option("checkpointLocation", f"{root}/_checkpoints/late")
     .trigger(availableNow=True).start().awaitTermination())
    return case_table(spark, root)


def case_table(spark: SparkSession, root: str) -> DataFrame:
    """The case table of the rows that have arrived so far."""
    store = BatchStore(root, "late")
    return store.current(spark, store.last_commit(spark), "cases", CASE)
