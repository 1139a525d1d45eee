"""The whole pipeline over a small corpus made for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# The key is made up for the test.
KEY = "password = hunter2hunter2hunter2"
ITEM = "which of these rivers crosses the old border twice before it reaches the northern sea in winter"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(5)
    words = ["".join(rng.choices("aeioulnrst", k=6)) for _ in range(400)]
    text = lambda n=60: " ".join(rng.choices(words, k=n))
    rows = [(i, text() + " vilegrumble" * (i % 5 == 0), "ab"[i % 2]) for i in range(200)]
    shared = text(80)
    rows += [(300 + i, f"{shared} {i}", "a") for i in range(10)]
    rows += [(400, f"{text(20)} {ITEM} {text(20)}", "b"), (401, f"{text()} {KEY} {text()}", "b"), (402, None, None), (403, "", "a")]
    rows += [(401, rows[-3][1], "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({
        "n_chars": F.length("text").cast("long"), "copy": F.lit("c"), "toxicity": F.lit("t"), "size": F.lit("s"),
        "leaks": F.lit(1), "secrets": F.lit(2.5), "tags": F.create_map(F.lit("k"), F.col("doc_id"))})
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, "vile")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs


def test_every_stage_takes_effect_and_other_columns_stay(spark, corpus):
    folder, docs = corpus
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == [*docs.columns, "copy_"]
    rows = {r["doc_id"]: r for r in mixed.collect()}
    assert not {i for i in rows if i < 200 and i % 5 == 0}, "toxic documents"
    assert {i for i in rows if 300 <= i < 310} <= {300}, "near copies"
    assert 400 not in rows, "a benchmark item"
    assert len([i for i in rows if i < 200]) > 100
    assert all((r["copy"], r["toxicity"], r["size"], r["leaks"], r["secrets"], r["tags"]) == ("c", "t", "s", 1, 2.5, {"k": i})
               for i, r in rows.items())
    assert all(r["n_chars"] == len(r["text"]) for r in rows.values())


def test_stages_one_by_one(spark, corpus):
    folder, docs = corpus
    kept = {name: stage(spark, docs, folder) for name, stage in corpus_pipeline.STAGES}
    assert all(kept[name].columns == docs.columns for name, _ in corpus_pipeline.STAGES[:-1])
    copies = [r["doc_id"] for r in kept["near_duplicates"].collect()]
    assert sorted(copies) == sorted({r["doc_id"] for r in docs.collect()} - set(range(301, 310)))
    redacted = [r["text"] for r in kept["secrets"].filter("doc_id = 401").collect()]
    assert len(redacted) == 2 and all("hunter2" not in t and "[SECRET]" in t for t in redacted)
    assert all(stage(spark, docs.limit(0), folder).count() == 0 for _, stage in corpus_pipeline.STAGES[1:])
