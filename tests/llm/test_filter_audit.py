"""Filter interactions against running all filters in every order."""

from __future__ import annotations

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from mawsim.llm import filter_audit

NAMES = ["few_words", "repeated_words", "capitals", "symbols", "copy"]


def fails(text: str | None) -> list[bool]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            bool(re.search("[#$%&*|]", text))]


def every_order(docs: list, labels: list) -> dict[tuple, tuple]:
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    parts: dict[str, list] = {}
    for i, text, source in docs:
        copied = i is not None and any(j is not None and j < i and (other or "") == (text or "") for j, other, _ in docs)
        parts.setdefault(source or "", []).append((i, [*fails(text), copied]))
    out = {}
    for part, rows in parts.items():
        steps, sums = {}, [0] * 5
        for order in itertools.permutations(range(5)):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if r[1][f]], [r for r in left if not r[1][f]]
                sums[f] += len(gone)
                steps["".join("ABCDE"[g] for g in order), step] = (
                    f, len(left), len(gone), sum(r[1][f] for r in rows) - len(gone), sum(r[1][f] and sum(r[1]) == 1 for r in rows),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
        out |= {(part, *key): (*counts, sums[f]) for key, (f, *counts) in steps.items()}
    return out


def test_equals_running_every_order(spark):
    rng = random.Random(1)
    pool = [None, "", " \t", "é" * 3] + [
        " ".join(rng.choices([f"w{k}" for k in range(rng.choice([9, 90]))] + ["CAPS"] * rng.choice([0, 20]), k=rng.choice([20, 49, 50, 70])))
        + rng.choice(["", "", " 5%", "\x0b#"]) for _ in range(60)]
    docs = [(i, rng.choice(pool), rng.choice(["a", "a", "b", "", None])) for i in range(400)]
    docs += [(None, pool[5], "a"), (None, pool[5], "a"), (7, docs[7][1], docs[7][2])]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 400, 2)] + [(4, 1, 1), (None, 1, 1), (999, 1, 1)]
    table = (spark.createDataFrame(docs, "doc_id long, text string, source string")
             .withColumns({"good": F.lit("clash"), "copy": F.lit(1), "part": F.lit("x"), "digest": F.lit("y")}))
    judged = filter_audit.judge(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = filter_audit.edges(judged, NAMES, "part", {"good": F.col("good"), "toxic": F.col("toxic")})
    rows = filter_audit.order_steps(found, "ABCDE").collect()
    counts = ["kept", "removed", "redundant", "unique_fails", "removed_good", "removed_toxic", "shapley"]
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in counts) for r in rows} == every_order(docs, labels)
    assert len(rows) == 3 * 600
    assert filter_audit.edges(judged.limit(0), NAMES, "part", {}).count() == 0


def test_one_order_and_too_many_filters(spark):
    seen = spark.createDataFrame([("p", True, True), ("p", True, False), ("p", False, False)], "part string, x boolean, y boolean")
    found = filter_audit.edges(seen, ["x", "y"], "part", {})
    assert [(r["step"], r["removed"], r["kept"]) for r in filter_audit.order_steps(found, "xy", ["yx"]).orderBy("step").collect()] == [(1, 1, 2), (2, 1, 1)]
    assert sorted({(r["filter"], r["shapley"]) for r in found.collect()}) == [(0, 3), (1, 1)]
    with pytest.raises(ValueError):
        filter_audit.edges(seen, ["x"] * 11, "part", {})
