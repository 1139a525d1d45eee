"""Language mixtures on texts of three made-up languages."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from mawsim.llm import language_mix

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "sen"], "bb": ["öst", "ich", "ver", "lo", "ung"], "cc": ["дом", "рек", "ама", "ни"]}


def text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    rows = [(text(rng, lang, rng.randint(5, 80)), lang) for lang in SYLLABLES for _ in range(40)]
    rows += [(None, "aa"), ("", "bb"), (text(rng, "cc", 50), None)]
    return language_mix.train(spark.createDataFrame(rows, "text string, lang string"))


def found(spark, model, texts: list[str | None]) -> list[list[tuple[str, float]]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("languages", F.lit("clash"))
    rows = language_mix.mixtures(docs, model).orderBy("doc_id").collect()
    return [[tuple(p) for p in r["languages"]] for r in rows]


def test_held_out_texts_have_one_language(spark, model):
    rng = random.Random(9)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(200)]
    out = found(spark, model, [text(rng, lang, rng.choice([4, 30, 300])) for lang in langs])
    assert sum(row[0][0] == lang for row, lang in zip(out, langs)) >= 198
    assert sum(len(row) == 1 for row in out) >= 190


def test_shares_of_mixed_texts(spark, model):
    rng = random.Random(4)
    mixed = [text(rng, "aa", 150) + " " + text(rng, "bb", 50), text(rng, "cc", 60) + text(rng, "aa", 60) + " " + text(rng, "bb", 180)]
    one, two = (dict(row) for row in found(spark, model, mixed))
    assert one == pytest.approx({"aa": 0.75, "bb": 0.25}, abs=0.06)
    assert two == pytest.approx({"aa": 0.2, "bb": 0.6, "cc": 0.2}, abs=0.06)


def test_odd_texts(spark, model):
    long = "kalomitu" * 40_000
    out = found(spark, model, [None, "", " 12 $ !\n", "\x00", long, long, "𝒳İ ka", "KALOMI"])
    assert out[:4] == [[]] * 4
    assert out[4] == out[5] and out[4][0][0] == "aa" and out[7][0][0] == "aa"
    nothing = language_mix.train(spark.createDataFrame([], "text string, lang string"))
    assert found(spark, nothing, ["ka", None]) == [[], []]
    assert found(spark, model, ["ka"])[0][0][0] == "aa"


def test_every_letter_has_a_trigram_and_every_word_an_owner():
    hashes, starts, owner = language_mix.trigrams(["ab c", None, "1", "ab", "x" * 50])
    assert len(hashes) == 3 + 2 + 50
    assert starts.tolist() == [0, 2, 3, 5, 29, 53] and owner.tolist() == [0, 0, 3, 4, 4, 4]
    assert (hashes[:2] == hashes[3:5]).all()
