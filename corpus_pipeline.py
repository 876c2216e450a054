"""From raw documents to packed training sequences.

Each stage gets the documents that the stage before it kept and returns the
same columns; the last returns where each document's tokens stand in the
training sequences. Between stages the documents are written as Parquet to the
cluster's shared folder, so a lost executor repeats one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger import session
from caseledger.llm import contamination, jobs, packing, quality, secrets, simhash
from caseledger.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return quality.keep_good(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicates, keep the document with the smallest id."""
    return simhash.keep_one(docs, shingle_words=4, most_bits=4)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages in a twentieth of their words or more."""
    return contamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mask in the place of every secret."""
    model = secrets.train(secrets.labelled_words(docs))
    return secrets.redact(docs, model).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and give them their places in sequences of 2048 tokens."""
    return packing.pack(docs, jobs.vocabulary_path())


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("secret redaction", redact_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = jobs.documents(spark, sf_dir)
    for i, (_, stage) in enumerate(STAGES):
        path = session.scratch_path(spark, f"corpus-stage-{i}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
