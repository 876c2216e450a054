"""Corpus jobs: each applies one operator to a whole table of a folder and returns its digest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.llm import (alignment, contamination, licenses, packing, page_text, pseudo_likelihood, quality, repeats, secrets, sharding,
                            simhash, warc, whitening)
from caseledger.sources.tables import table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary, the word-piece one by default, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens, with a checksum of its ids."""
    packed = packing.pack(documents(spark, tables_dir), vocabulary_path())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash over four-word shingles and its group of near-duplicates within four bits."""
    found = simhash.near_duplicates(documents(spark, tables_dir), shingle_words=4, most_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text statistics and the verdict of the quality rules."""
    found = quality.judge(documents(spark, tables_dir))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & F.col("rejected_by").isNull()).alias("kept"), "rejected_by")


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's licence phrases, its licence labels, and how sure the best one is."""
    found = licenses.scan(documents(spark, tables_dir))
    starts, named = F.col("phrases.first_word"), F.col("phrases.label")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(named).alias("base_labels"),
        joined(F.concat(named, F.col("spans.label"))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.cover"), F.lit(0.0))).alias("score"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words inside benchmark passages, and the items that they come from."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = contamination.find_passages(documents(spark, tables_dir), benchmark)
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"),
                        contamination.is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts by form, a checksum of those places, and all places."""
    texts = documents(spark, tables_dir)
    found = secrets.find_secrets(texts, secrets.train(secrets.labelled_words(texts)))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    placed = sharding.assign(documents(spark, tables_dir), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text."""
    found = page_text.extract(spark.read.parquet(table_path(tables_dir, "pages")))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it reads back from the web archives that this writes."""
    archives = warc.archive_pages(spark.read.parquet(table_path(tables_dir, "pages")), least_bytes=1000)
    found = warc.read_archives(spark, [r.archive for r in archives.select("archive").collect()])
    page = lambda column: F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    response = F.col("record_type") == "response"
    return found.select(
        page("record_id").alias("page_id"), F.when(response, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(response, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pseudo-likelihood under a network trained on all of them."""
    return pseudo_likelihood.fit_and_score(documents(spark, tables_dir))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four strongest components of the distinct vectors, one row per component."""
    found, fit = whitening.whiten(spark.read.parquet(table_path(tables_dir, "embeddings")), components=4)
    explained = [float(v / fit.trace) if fit.trace else None for v in fit.variances] if fit else []
    share = F.array(*map(F.lit, explained)).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("pos", "whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(fit.n if fit else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("pos")).alias("explained"), F.lit(fit.identity_error if fit else 0.0).alias("identity_error"))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words in passages of 35 words or more that stand elsewhere too, and a digest of its other words."""
    found = repeats.cut_repeats(documents(spark, tables_dir), window=35)
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens under two tokenizers, aligned by bytes, and how common their links are."""
    found = alignment.align(documents(spark, tables_dir), vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model"))
    return found.withColumn("groups_sha256", F.coalesce(F.sha2("groups", 256), F.lit(""))).drop("groups")
