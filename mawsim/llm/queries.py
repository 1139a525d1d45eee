"""Jobs over a folder of text tables: each applies one operator to a whole table."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mawsim.llm import (decontamination, filter_audit, html_wrappers, jaccard_join, language_mix, license_scan, mixing,
                        neighbours, secret_scan, token_counts, toxicity, warc, whitening)
from mawsim.session import work_dir
from mawsim.sources.tables import source_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(source_dir, name))


def secrets_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials per document: counts of the known shapes, a digest of their places, and all spans."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs)
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"),
                        F.sha2(secret_scan.span_list(known), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("secrets")).alias("spans"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """A mix of all documents at 1.5 times their words, no source repeated more than twice."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def licenses_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices per document, with a score of the best evidence."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = license_scan.scan_licenses(docs)
    starts = F.transform("phrases", lambda p: p["start"])
    labels = lambda spans: F.transform(spans, lambda p: p["label"])
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        joined(labels("phrases")).alias("base_labels"),
                        joined(F.concat(labels("phrases"), labels("templates"))).alias("labels"),
                        F.when(F.size("phrases") > 0, 1.0).otherwise(
                            F.coalesce(F.array_max(F.transform("templates", lambda t: t["share"])), F.lit(0.0))).alias("score"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 4096 tokens."""
    docs = _table(spark, source_dir, "documents").select(
        "doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    counted = token_counts.prefix_token_counts(docs, keep=["doc_id", "n_bytes"])
    tokens = token_counts.tokens_within(F.col("prefix_tokens"), F.size("prefix_tokens"))
    return counted.select("doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > 4096).alias("over_limit"))


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages as WARC records, then list what the archives hold."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url", "html")
    folder = f"{work_dir(spark, source_dir, 'warc')}/{uuid.uuid4().hex}"
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = warc.read_archives(warc.write_archives(pages, folder, date), payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item within 5% edits: one row per document and item."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, _table(spark, source_dir, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", F.inline("leaks"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to 75% or more."""
    return jaccard_join.similar_groups(_table(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    vectors = _table(spark, source_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a classifier that has not seen the held-out labels."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(docs, _table(spark, source_dir, "labels").filter(~held_out))
    return toxicity.score(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page, read through the wrapper of its host."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url", "html")
    texts = html_wrappers.extract_main_text(pages, keep=["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embeddings on their eight leading components, each with unit variance."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors, components=8)
    explained = F.array(*[F.lit(float(v)) for v in model.explained]) if model else F.array().cast("array<double>")
    rows = whitening.whiten(vectors, model).select(
        "vec_id", F.posexplode("whitened").alias("place", "whitened"), "deviation")
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
                       "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"),
                       F.lit(model.identity_error if model else None).cast("double").alias("identity_error"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main language of every document and its share of the words, learned without the held-out fifth."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_mix.train(docs.filter(~held_out))
    found = language_mix.mixtures(docs.drop("lang"), model, keep=["doc_id"])
    main = F.get("languages", F.lit(0))
    return found.select("doc_id", held_out.alias("held_out"), F.coalesce(main["lang"], F.lit("und")).alias("lang_pred"),
                        F.coalesce(main["share"], F.lit(0.0)).alias("score"), "languages")


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five text filters remove from each source, at every step of every order."""
    judged = filter_audit.judge(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))
    names = ["few_words", "repeated_words", "capitals", "symbols", "copy"]
    found = filter_audit.edges(judged, names, "part", {"good": F.col("good"), "toxic": F.col("toxic")})
    return filter_audit.order_steps(found, "ABCDE").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
        F.col("removed_good").alias("good_lost"), F.col("removed_toxic").alias("toxic_lost"), "shapley")
