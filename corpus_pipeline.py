"""Turn raw documents into a training mix.

Each stage reads all that the one before it kept.  Toxic documents go, one
document of each group of near copies stays, documents that hold benchmark items
go, secrets are replaced by a mark, and the sources are mixed to their target
weights.

Defined results: stages read nothing but ``doc_id``, ``text`` and ``source``, so any
other column passes through as it is, whatever its name and type; only ``n_chars``
follows a redacted text.  Null and empty texts are neither toxic nor copies nor
leaks, but have no words to mix.  Of rows equal in id and text one stays.  Texts are
read whole.  An empty table gives an empty mix.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mawsim.llm import decontamination, jaccard_join, mixing, secret_scan, toxicity
from mawsim.session import work_dir
from mawsim.sources.tables import source_path


def _set_aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The documents with all columns that no stage reads out of the way, and the columns that bring them back."""
    names = {c: c if c in ("doc_id", "text", "source") else f"__kept_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), [F.col(new).alias(old) for old, new in names.items()]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below 0.3 by a classifier trained on the labelled ones."""
    plain, back = _set_aside(docs)
    model = toxicity.train(plain, spark.read.parquet(source_path(sf_dir, "labels")))
    return toxicity.score(plain, model).filter("toxicity < 0.3").select(*back)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = jaccard_join.similar_groups(docs.select("doc_id", "text"))
    copies = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    # Ids are nearly always unique, so only rows that share one are compared.
    repeated = docs.groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias("__id"))
    if repeated.isEmpty():
        return kept
    same = kept["doc_id"].eqNullSafe(repeated["__id"])
    return kept.join(repeated, same, "left_anti").unionByName(
        kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    plain, back = _set_aside(docs)
    benchmark = spark.read.parquet(source_path(sf_dir, "benchmark"))
    return decontamination.find_leaks(plain, benchmark).filter(F.size("leaks") == 0).select(*back)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    plain, back = _set_aside(docs)
    found = secret_scan.find_secrets(plain).withColumn("text", secret_scan.redact(F.col("text"), F.col("secrets")))
    redacted = found.select(*back, (F.size("secrets") > 0).alias("__redacted"))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.when(F.col("__redacted"), F.length("text")).otherwise(F.col("n_chars")))
    return redacted.drop("__redacted")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix itself: every document as often as its source's target asks.

    The last column, ``copy``, numbers its repetitions (``copy_`` if the documents have a column of that name).
    """
    plain, back = _set_aside(docs)
    number = "copy"
    while number in docs.columns:
        number += "_"
    mixed = mixing.mix_sources(plain).filter("repeats > 0")
    return mixed.select(*back, F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats"))).alias(number))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored before the next one reads it."""
    folder = f"{work_dir(spark, sf_dir, 'corpus')}/{uuid.uuid4().hex}"
    docs = spark.read.parquet(source_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
