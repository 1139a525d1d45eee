"""Secret scan: known credential shapes plus a randomness test battery.

Three shapes are always reported: assignments to password-like names, cloud
access keys and long hexadecimal runs.  In addition every long run of key
characters is judged by how unlikely ordinary writing would produce it:

* chi-squared distance of its symbols from a uniform alphabet,
* number of runs of one character kind (digit, capital, small letter),
* correlation of neighbouring symbols,

each for the alphabet inferred from the run (hexadecimal, one-case
alphanumeric or base64).  The three deviations are combined, and a weighted
Benjamini-Hochberg step over the candidates of a document, with weights in
proportion to length, bounds the share of false findings.

Defined results: null text is scanned as empty; equal rows get equal results;
positions count code points and ends are exclusive; an input column named
``secrets`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# kind, pattern, group whose length counts, least length of that group.
SHAPES = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)
# Key characters of at least two kinds.  A lone run of digits or of one letter case is a number or a word, and so are
# words that only begin with a capital, alone or joined.
LEAST = 12
CANDIDATE = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{%d})(?=[A-Za-z+/_=-]*(?:[0-9]|[A-Za-z][A-Z]))"
             r"(?=[0-9+/_=-]*[A-Za-z])(?=[A-Z+/_=-]*[a-z0-9])[A-Za-z0-9+/_=-]+" % LEAST)
SPAN = "struct<kind:string,start:bigint,stop:bigint>"

# How ordinary words and identifiers behave: chance that two symbols agree, that
# three agree, that neighbours differ in kind, and correlation of neighbours.
PAIR_AGREE, TRIPLE_AGREE, KIND_CHANGE, NEIGHBOUR_CORRELATION = 0.075, 0.0068, 0.12, 0.4


def _spans(text: Column, found: Column, gaps: Column, values: Column, kind: str, least: int) -> Column:
    """Spans of the matches ``found`` that lie between the texts ``gaps``, if their value is long enough."""
    state = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("out"))
    steps = F.zip_with(F.slice(gaps, 1, F.size(found)), F.arrays_zip(found.alias("m"), values.alias("v")),
                       lambda gap, hit: F.struct(F.length(gap).cast("bigint").alias("gap"),
                                                 F.length(hit["m"]).cast("bigint").alias("len"),
                                                 F.length(hit["v"]).alias("value")))

    def step(acc, x):
        start = acc["at"] + x["gap"]
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + x["len"]).alias("stop"))
        return F.struct((start + x["len"]).alias("at"),
                        F.when(x["value"] >= least, F.array_append(acc["out"], span)).otherwise(acc["out"]).alias("out"))

    return (F.when(F.exists(values, lambda v: F.length(v) >= least), F.aggregate(steps, state, step)["out"])
            .otherwise(F.array().cast(f"array<{SPAN}>")))


def _randomness(word: Column) -> Column:
    """Combined deviation (in standard errors) of a run of symbols from ordinary writing."""
    n = F.length(word).cast("double")
    symbols = F.split(word, "")
    alphabet = (F.when(word.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16.0)
                .when(word.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), 36.0).otherwise(64.0))
    squares = F.aggregate(F.array_distinct(symbols), F.lit(0.0),
                          lambda acc, s: acc + F.pow(n - F.length(F.replace(word, s, F.lit(""))), F.lit(2.0)))
    chi = alphabet * squares / n - n
    pairs = n * (n - 1)
    expected = alphabet * (1 + (n - 1) * PAIR_AGREE) - n
    spread = alphabet / n * F.sqrt(2 * pairs * PAIR_AGREE * (1 - PAIR_AGREE)
                                   + 4 * pairs * (n - 2) * (TRIPLE_AGREE - PAIR_AGREE ** 2))
    # A joiner belongs to the part after it and, where there are only words, a capital to its word.
    kinds = F.length(F.when(~word.rlike("[0-9]|[A-Z](?![a-z])"), F.regexp_replace(word, "[+/_=-]*[A-Z]?[a-z]+", "x"))
                     .otherwise(F.regexp_replace(word, "[+/_=-]?([0-9]+|[a-z]+|[A-Z]+)|[+/_=-]+", "x")))
    changes = (kinds - 1 - (n - 1) * KIND_CHANGE) / F.sqrt((n - 1) * KIND_CHANGE * (1 - KIND_CHANGE))
    codes = F.transform(symbols, lambda s: F.ascii(s).cast("double"))
    mean = F.aggregate(codes, F.lit(0.0), lambda acc, x: acc + x) / n
    total = F.aggregate(codes, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    shifted = F.zip_with(F.slice(codes, F.lit(1), F.length(word) - 1), F.slice(codes, F.lit(2), F.length(word) - 1),
                         lambda a, b: (a - mean) * (b - mean))
    serial = F.aggregate(shifted, F.lit(0.0), lambda acc, x: acc + x) / F.nullif(total, F.lit(0.0))
    correlation = (NEIGHBOUR_CORRELATION - F.coalesce(serial, F.lit(1.0))) * F.sqrt(n)
    return ((expected - chi) / spread + changes + correlation) / 3 ** 0.5


def _discoveries(candidates: Column, false_rate: float) -> Column:
    """Candidates kept by the length-weighted step-up procedure over one document."""
    count = F.size(candidates)
    mean = F.aggregate(candidates, F.lit(0.0), lambda acc, c: acc + (c["stop"] - c["start"])) / count
    # exp(-z^2 / 2) / 2 bounds the normal tail from above.
    scored = F.transform(candidates, lambda c: F.struct(
        (F.when(c["z"] > 0, F.exp(-c["z"] * c["z"] / 2) / 2).otherwise(1.0) * mean / (c["stop"] - c["start"])).alias("p"),
        F.struct(F.lit("random").alias("kind"), c["start"].alias("start"), c["stop"].alias("stop")).alias("span")))
    ordered = F.array_sort(scored)
    passing = F.aggregate(
        F.transform(ordered, lambda c, i: F.when(c["p"] <= (i + 1) * false_rate / count, i + 1).otherwise(0)),
        F.lit(0), lambda acc, x: F.greatest(acc, x))
    return F.transform(F.slice(ordered, F.lit(1), passing), lambda c: c["span"])


def find_secrets(docs: DataFrame, text_col: str = "text", false_rate: float = 0.001) -> DataFrame:
    """Adds ``secrets``: spans ``(kind, start, stop)`` ordered by start, then by kind as listed in ``SHAPES``.

    ``false_rate`` bounds the expected share of false findings among the
    additional spans of kind ``random`` in each document.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    shapes = [*SHAPES, ("random", CANDIDATE, 0, LEAST)]
    found = docs.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
    # Each regular expression runs once per text: matches first, then gaps where there are any.
    found = found.withColumns({f"_m_{k}": F.regexp_extract_all("_text", F.lit(p), F.lit(0)) if k != "hex"
                               else F.regexp_extract_all("_text", F.lit(r"[0-9a-f]{16,}"), F.lit(0)) for k, p, _, _ in shapes})
    pattern = {k: r"[0-9a-f]{16,}" if k == "hex" else p for k, p, _, _ in shapes}
    group = lambda k, g: F.transform(f"_m_{k}", lambda m: F.regexp_extract(m, pattern[k], g)) if g else F.col(f"_m_{k}")
    found = found.withColumns({f"_v_{k}": group(k, g) for k, _, g, _ in shapes}
                              | {f"_g_{k}": F.when(F.size(f"_m_{k}") > 0, F.split(text, pattern[k], -1))
                                 .otherwise(F.array().cast("array<string>")) for k, *_ in shapes})
    found = found.withColumns({f"_s_{k}": _spans(text, F.col(f"_m_{k}"), F.col(f"_g_{k}"), F.col(f"_v_{k}"), k, least)
                               for k, _, _, least in shapes})
    tested = F.zip_with("_s_random", "_m_random", lambda s, m: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), _randomness(m).alias("z")))
    found = found.withColumn("_tested", F.when(F.size("_s_random") > 0, tested))
    extra = F.when(F.size("_tested") > 0, _discoveries(F.col("_tested"), false_rate)).otherwise(
        F.array().cast(f"array<{SPAN}>"))
    order = {k: i for i, (k, *_) in enumerate(shapes)}
    keyed = F.flatten(F.array(*[F.transform(s, lambda x, i=order[k]: F.struct(
        x["start"].alias("start"), F.lit(i).alias("rank"), x["stop"].alias("stop"), x["kind"].alias("kind")))
        for k, s in [*((k, F.col(f"_s_{k}")) for k, *_ in SHAPES), ("random", extra)]]))
    ordered = F.transform(F.array_sort(keyed), lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"),
                                                                  x["stop"].alias("stop")))
    return found.withColumn("secrets", ordered).drop(
        "_text", "_tested", *[f"_{part}_{k}" for part in "mvgs" for k, *_ in shapes])


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span, or group of overlapping spans, replaced by ``mark``."""
    state = F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at"))

    def step(acc, s):
        gap = F.substring(text, (acc["at"] + 1).cast("int"), F.greatest(s["start"] - acc["at"], F.lit(0)).cast("int"))
        return F.struct(F.when((s["start"] >= acc["at"]), F.concat(acc["out"], gap, F.lit(mark)))
                        .otherwise(acc["out"]).alias("out"), F.greatest(acc["at"], s["stop"]).alias("at"))

    done = F.aggregate(spans, state, step, lambda acc: F.concat(
        acc["out"], F.substring(text, (acc["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
