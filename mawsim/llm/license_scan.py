"""Licence scan: phrases in place, and an exact set-similarity join against licence templates.

Phrases are found where their words stand consecutively.  Templates are found
by containment: a block of text matches when it holds at least ``threshold`` of
a template's distinct words.  The join is exact and avoids comparing every
block with every template:

* the words of all templates are ordered by how many documents hold them,
  rarest first;
* only documents that hold enough of a template's words are cut into blocks;
* prefix filter: a matching block must hold one of a template's first
  ``|T| - required + 1`` words;
* length filter: a block with fewer template words than required cannot match;
* positional filter: after the first common word, the shorter remainder of the
  two ordered word lists bounds the overlap still possible.

Relatives such as the GPL and the LGPL share nearly all words, so their notices
must also hold the consecutive words that tell them apart.

Blocks are twice as long as the template and start at every half of its length,
so a notice with up to half as many words inserted lies in one wherever it starts.

Defined results: null or wordless text has no words, places or labels and a
score of 0; texts are read whole, however long; equal rows get equal results; an
empty table gives an empty result; input columns named like a result are replaced.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

# Public licence notices, by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("BSD-2-Clause", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                     "and the following disclaimer in the documentation and/or other materials provided with the "
                     "distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the License, "
                "or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
                 "License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((f"CC-{code}-4.0", text) for code, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
      for text in (f"Licensed under CC {code} 4.0.", f"Licensed under a Creative Commons {name} 4.0 International License.")),
)
# Consecutive words that tell relatives apart: a notice that holds one of its template's must hold it too.
TELLING = ("gnu general", "lesser general", "affero general", "version 2 of", "version 2 1", "version 3",
           "distribution this software is",
           *(f"{kind} 4 0" for kind in ("cc by", "by sa", "by nd", "by nc", "nc sa", "nc nd", "commons attribution",
                                        "attribution sharealike", "attribution noderivatives", "attribution noncommercial",
                                        "noncommercial sharealike", "noncommercial noderivatives")))


@dataclass(frozen=True)
class _Template:
    label: str
    words: tuple[str, ...]
    required: int
    block: int
    telling: tuple[str, ...]


def _template_words(text: str) -> list[str]:
    return [w for w in re.split(SEPARATORS, text.lower()) if w]


def words_of(text: Column) -> Column:
    """Words of digits, small letters and non-ASCII characters after lower-casing A-Z."""
    # The Kelvin sign is no A-Z letter but lower-cases to k; another non-ASCII letter stands in for it.
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ǩ")))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _places(words: Column, phrase: str, label: str) -> Column:
    """Places where the words of ``phrase`` stand consecutively."""
    parts = phrase.split()
    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1),
                      lambda i: F.forall(F.array(*[F.struct(F.lit(k).alias("k"), F.lit(p).alias("p")) for k, p in enumerate(parts)]),
                                         lambda x: F.get(words, i + x["k"]).eqNullSafe(x["p"])))
    found = F.transform(starts, lambda i: F.struct(F.lit(label).alias("label"), i.cast("long").alias("start")))
    present = F.size(F.array_intersect(words, F.array(*map(F.lit, parts)))) == len(set(parts))
    return F.when(present, found).otherwise(F.array().cast("array<struct<label:string,start:bigint>>"))


def _ordered_templates(words: DataFrame, templates, threshold: float) -> tuple[list[_Template], list[str]]:
    """Templates with their words in one global order, rarest first, and that order.

    Only the frequencies of template words reach the driver.
    """
    vocabulary = sorted({w for _, text in templates for w in _template_words(text)})
    counts = (words.select(F.explode(F.array_intersect("__words", F.array(*map(F.lit, vocabulary)))).alias("w"))
              .groupBy("w").count().collect())
    frequency = {r["w"]: r["count"] for r in counts}
    ranked, out = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w)), []
    for label, text in templates:
        tokens = _template_words(text)
        order = tuple(w for w in ranked if w in set(tokens))
        out.append(_Template(label, order, math.ceil(threshold * len(order)), len(tokens),
                             tuple(t for t in TELLING if f" {t} " in f" {' '.join(tokens)} ")))
    return out, ranked


def _matches(words: Column, present: Column, template: _Template, order: Column) -> Column:
    """Blocks of ``words`` that hold enough of one template; ``present`` are all template words among them."""
    prefix = F.array(*map(F.lit, template.words[:len(template.words) - template.required + 1]))
    tokens, size = F.array(*map(F.lit, template.words)), len(template.words)
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - template.block, F.lit(0)), F.lit(max(template.block // 2, 1)))
    # array_intersect keeps the order of its first argument: the block's template words, rarest first.
    blocks = F.transform(starts, lambda i: F.struct(
        i.cast("long").alias("start"), F.array_intersect(order, F.slice(words, i + 1, 2 * template.block)).alias("held")))

    def possible(block):
        first = F.get(F.array_intersect(tokens, block["held"]), 0)
        rest = F.least(size - F.array_position(tokens, first), F.size(block["held"]) - F.array_position(block["held"], first))
        return (F.size(block["held"]) >= template.required) & (rest + 1 >= template.required)

    near = F.filter(blocks, lambda b: F.arrays_overlap(b["held"], prefix) & possible(b))
    counted = F.transform(near, lambda b: F.struct(
        F.lit(template.label).alias("label"), b["start"].alias("start"),
        (F.size(F.array_intersect(tokens, b["held"])) / size).alias("share")))
    text = lambda m: F.concat(F.lit(" "), F.array_join(F.slice(words, m["start"].cast("int") + 1, 2 * template.block), " "), F.lit(" "))

    def matching(m):
        enough = m["share"] >= template.required / size
        for phrase in template.telling:
            enough = enough & F.contains(text(m), F.lit(f" {phrase} "))
        return enough

    held = F.filter(counted, matching)
    return F.when(F.size(F.array_intersect(present, tokens)) >= template.required, held).otherwise(
        F.array().cast("array<struct<label:string,start:bigint,share:double>>"))


def scan_licenses(docs: DataFrame, text_col: str = "text", phrases=PHRASES, templates=TEMPLATES,
                  threshold: float = 0.9) -> DataFrame:
    """Adds ``n_words``, ``phrases`` (label, start) and ``templates`` (label, start of block, share held)."""
    docs = docs.drop("n_words", "phrases", "templates", "__words", "__present")
    words = docs.withColumn("__words", words_of(F.col(text_col)))
    ordered, ranked = _ordered_templates(words, templates, threshold)
    order = F.array(*map(F.lit, ranked))
    words = words.withColumn("__present", F.array_intersect(order, "__words"))
    return words.select(
        *docs.columns, F.size("__words").cast("long").alias("n_words"),
        F.concat(*[_places(F.col("__words"), p, label) for p, label in phrases]).alias("phrases"),
        F.concat(*[_matches(F.col("__words"), F.col("__present"), t, order) for t in ordered]).alias("templates"))
