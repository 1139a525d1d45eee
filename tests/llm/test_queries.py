"""Every job over the text, vector and page tables: columns, whole tables, and what follows from their rows."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from mawsim.llm import queries

COLUMNS = {
    queries.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.nearest_vectors: "query_id bigint, rank int, vec_id bigint, score double",
    queries.secrets_in_documents: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    queries.licenses_in_documents: "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                                   "base_labels string, labels string, score double",
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.document_toxicity: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.similar_documents: "doc_id bigint, n_shingles bigint, component_id bigint",
    queries.document_tokens: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.page_archive: "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint",
    queries.benchmark_leaks: "doc_id bigint, item_id bigint",
    queries.whitened_vectors: "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.filter_interactions: "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
                                 "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint",
}
PER_ROW = {queries.page_texts: "pages", queries.page_archive: "pages", **dict.fromkeys(
    (queries.secrets_in_documents, queries.licenses_in_documents, queries.source_mix, queries.document_toxicity,
     queries.similar_documents, queries.document_tokens, queries.document_languages), "documents")}


@pytest.fixture(scope="module")
def results(spark, sf_small):
    found = {job: job(spark, sf_small) for job in COLUMNS}
    return {job: (df.dtypes, df.collect()) for job, df in found.items()}


def test_columns_and_number_of_rows(spark, sf_small, results):
    for job, columns in COLUMNS.items():
        types, rows = results[job]
        wanted = [tuple(c.split()) for c in columns.split(", ")]
        assert [c for c in types if c in wanted] == wanted, job.__name__
        if job in PER_ROW:
            assert len(rows) == spark.read.parquet(f"{sf_small}/{PER_ROW[job]}.parquet").count(), job.__name__


def test_values_follow_from_the_texts(spark, sf_small, results):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    digests = {r["doc_id"]: r["base_sha256"] for r in results[queries.secrets_in_documents][1]}
    shapes = ((r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, "assign"),
              (r"AKIA[A-Z0-9]+", 0, 18, "access"), (r"[0-9a-f]+", 0, 16, "hex"))
    for i, text in texts.items():
        spans = [(m.start(), n, m.end(), kind) for n, (pattern, group, least, kind) in enumerate(shapes)
                 for m in re.finditer(pattern, text, re.A) if len(m[group]) >= least]
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        assert digests[i] == hashlib.sha256(joined.encode()).hexdigest()
    assert all(r["n_bytes"] == len(texts[r["doc_id"]].encode()) and r["over_limit"] == (r["n_tokens"] > 4096)
               for r in results[queries.document_tokens][1])
    for r in results[queries.document_toxicity][1]:
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3)


def test_held_out_documents_get_their_language(spark, sf_small, results):
    langs = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf_small}/documents.parquet").filter(F.col("lang").isNotNull()).collect()}
    held = [r for r in results[queries.document_languages][1] if r["held_out"] and r["doc_id"] in langs]
    assert held and sum(r["lang_pred"] == langs[r["doc_id"]] for r in held) >= 0.97 * len(held)


def test_whitened_vectors_have_unit_variance(results):
    rows = results[queries.whitened_vectors][1]
    for component in range(1, 9):
        values = [r["whitened"] for r in rows if r["component"] == component]
        assert len(values) == rows[0]["n"] and sum(v * v for v in values) / len(values) == pytest.approx(1)
    assert rows[0]["identity_error"] < 1e-9
