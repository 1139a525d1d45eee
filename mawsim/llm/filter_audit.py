"""How filters interact: what each removes, for every order in which they can run.

A document that several filters reject is removed by the first of them, so a
filter's count depends on the order.  After a set of filters has run, the same
documents are left whatever their order was.  The sets form a lattice with 2^n
states, and an order is a path through it, one edge a filter.  Counting the paths
that reach the start of an edge (forward) and those that leave its end (backward)
gives the number of orders that use it; weighting the removals of the edges with
it gives each filter's sum over all orders (n! times its Shapley value).  What a
given order removes at each step is read from the same edges.

Documents are counted by the set of filters that reject them before anything
else, so only 2^n rows a part enter the lattice.

Defined results: null text is empty; a null source is the empty one; a document
without a label counts as neither good nor toxic, and with several labels as
either if one says so; a row without an id has no label and is never a copy, nor
is one copied from it; rows with equal ids are no copies of each other.  Texts are read whole.
An empty table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"


def text_rules(text: Column) -> dict[str, Column]:
    """Rules that need nothing but the text: true where a document fails."""
    words = F.array_remove(F.split(text, WHITE), "")
    return {
        "few_words": F.size(words) < 50,
        "repeated_words": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "capitals": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        "symbols": text.rlike("[#$%&*|]"),
    }


def add_copies(docs: DataFrame, digest_col: str, name: str, id_col: str = "doc_id") -> DataFrame:
    """Adds ``name``: whether a row with a smaller id has the same digest.

    Only the smallest id of each digest is looked up, together with the id, so a
    text that very many documents share doesn't meet in one task.
    """
    first = (docs.groupBy(digest_col).agg(F.min(id_col).alias(id_col)).filter(F.col(id_col).isNotNull())
             .withColumn("_first", F.lit(True)))
    return (docs.join(first, [id_col, digest_col], "left")
            .withColumn(name, F.col("_first").isNull() & F.col(id_col).isNotNull()).drop("_first"))


def _bits(names: list[str]) -> Column:
    """Set of the true columns, the first name as the lowest bit."""
    return sum((F.when(F.col(n), F.lit(1 << i)).otherwise(F.lit(0)) for i, n in enumerate(names)), F.lit(0))


def path_counts(n: int) -> list[tuple[int, int, int]]:
    """Edges of the lattice: (state before, filter, orders that use the edge)."""
    states = range(1 << n)
    forward, backward = [0] * (1 << n), [0] * (1 << n)
    forward[0] = backward[-1] = 1
    for state in states:
        for f in range(n):
            if not state >> f & 1:
                forward[state | 1 << f] += forward[state]
    for state in reversed(states):
        for f in range(n):
            if not state >> f & 1:
                backward[state] += backward[state | 1 << f]
    return [(state, f, forward[state] * backward[state | 1 << f])
            for state in states for f in range(n) if not state >> f & 1]


def edges(failures: DataFrame, names: list[str], part_col: str, counts: dict[str, Column]) -> DataFrame:
    """One row per part and edge of the lattice.

    ``failures`` has a Boolean column per filter.  Columns: the part, ``before``
    (the set of filters that have run), ``filter`` (its number), ``orders``,
    ``kept``, ``removed``, ``redundant``, ``unique_fails``, ``removed_<name>``
    for each further count, and ``shapley``.
    """
    n, measures = len(names), {"all": F.lit(1), **counts}
    if n > 10:
        raise ValueError("more than 10 filters would need more than 1,024 states a part")
    seen = (failures.groupBy(part_col, _bits(names).alias("_set"))
            .agg(*[F.sum(c.cast("long")).alias(m) for m, c in measures.items()])
            .groupBy(part_col).agg(F.collect_list(F.struct("_set", *measures)).alias("_seen")))

    def left(measure: str) -> Column:
        """For every state, the documents that none of its filters rejects."""
        return F.transform(F.sequence(F.lit(0), F.lit((1 << n) - 1)), lambda state: F.aggregate(
            F.filter("_seen", lambda s: s["_set"].bitwiseAND(state) == 0), F.lit(0).cast("long"),
            lambda total, s: total + F.coalesce(s[measure], F.lit(0))))

    states = seen.select(part_col, "_seen", *[left(m).alias(f"_left_{m}") for m in measures])
    lattice = F.array(*[F.struct(F.lit(s).alias("before"), F.lit(f).alias("filter"), F.lit(1 << f).alias("_alone"),
                                 F.lit(w).cast("long").alias("orders")) for s, f, w in path_counts(n)])
    after = F.col("before") + F.col("_alone")
    at = lambda measure, state: F.get(F.col(f"_left_{measure}"), state)
    lost = lambda measure: at(measure, F.col("before")) - at(measure, after)
    # All documents that fail the filter are those it would remove if it ran first.
    failing = at("all", F.lit(0)) - at("all", F.col("_alone"))
    others = F.lit((1 << n) - 1) - F.col("_alone")
    table = (states.select("*", F.inline(lattice))
             .select(part_col, "before", "filter", "orders", at("all", after).alias("kept"), lost("all").alias("removed"),
                     (failing - lost("all")).alias("redundant"), (at("all", others) - at("all", F.lit((1 << n) - 1))).alias("unique_fails"),
                     *[lost(m).alias(f"removed_{m}") for m in counts]))
    everywhere = Window.partitionBy(part_col, "filter")
    return table.withColumn("shapley", F.sum(F.col("orders") * F.col("removed")).over(everywhere))


def order_steps(found: DataFrame, letters: str, orders: list[str] | None = None) -> DataFrame:
    """The edges that each order takes: adds ``filter_order`` and ``step`` (from 1).

    ``letters`` names the filters, one letter each; ``orders`` defaults to all.
    """
    orders = orders or ["".join(p) for p in itertools.permutations(letters)]
    steps = [(sum(1 << letters.index(c) for c in order[:i]), letters.index(c), order, i + 1)
             for order in orders for i, c in enumerate(order)]
    table = found.sparkSession.createDataFrame(steps, "before int, filter int, filter_order string, step int")
    # n! x n rows for all orders: 600 for five filters.
    small = F.broadcast(table) if len(steps) <= 5 * math.factorial(8) else table
    return found.join(small, ["before", "filter"])


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          part_col: str = "source") -> DataFrame:
    """Per document: ``part``, a column for each text rule, ``copy``, and its labels ``good`` and ``toxic``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    judged = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                         F.unhex(F.sha2(text, 256)).alias("digest"), *[c.alias(n) for n, c in text_rules(text).items()])
    marks = labels.groupBy(F.col(id_col).alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return add_copies(judged, "digest", "copy").drop("digest").join(marks, "doc_id", "left")
