"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but never
more than ``max_epochs`` passes over its own words.  What a capped source
leaves over goes to the others by weight, until no target is above its cap.
Whole passes repeat every document; the fractional pass takes documents in the
order of a seeded hash until the source's target is reached.

Defined results: a document with null or blank text has size 0 and nothing is
taken from it; texts are read whole; a null source is a source of its own, ranked last; equal rows
are taken or left together; an empty table gives an empty mix; input columns
named like a result are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mawsim.operators.demand import dense_index
from mawsim.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
# The hash order of a source is cut into this many equal ranges; only the range
# in which the target is reached is ordered document by document.
RANGE_BITS = 10
# The table of sources is broadcast up to this size; beyond it, the documents of a source are dealt into parts.
FEW_SOURCES, FEW_CHARACTERS, PARTS = 10_000, 1_000_000, 64


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   max_epochs: float = 2.0) -> DataFrame:
    """Target words per source from ``(_source, source_size)`` rows, one per source.

    Weights repeat over the sources in code point order, null last.  The level
    (words per unit of weight) rises from pass to pass as capped sources leave
    their excess; a pass is one small aggregate, and only sums reach the driver.
    """
    ranks = dense_index(sizes, "_source", "_rank")
    ranked = sizes.join(ranks, "_source", "left")
    named = ranks.count()
    index = F.coalesce(F.col("_rank"), F.lit(named)) % len(weights)
    table = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (ranked.withColumn("_weight", F.get(table, index.cast("int")))
              .withColumn("_cap", F.col("source_size") * max_epochs).drop("_rank").checkpoint())
    total = (ranked.agg(F.sum("source_size").alias("n")).first()["n"] or 0) * share
    level, capped = 0.0, -1
    while True:
        over = (F.col("_weight") * level) > F.col("_cap") if level else F.lit(False)
        row = ranked.agg(F.sum(F.when(over, F.col("_cap")).otherwise(0.0)).alias("fixed"),
                         F.sum(F.when(over, 0.0).otherwise(F.col("_weight"))).alias("open"),
                         F.count(F.when(over, 1)).alias("n")).first()
        if row["n"] == capped or not row["open"]:
            break
        capped, level = row["n"], max(total - row["fixed"], 0.0) / row["open"]
    return ranked.select("_source", "source_size",
                         F.least(F.col("_cap"), F.col("_weight") * F.lit(level)).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2.0,
                seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Documents with ``size``, ``source_size``, ``target``, ``repeats`` and ``taken`` (= size x repeats).

    ``share`` is the size of the mix relative to all words.  The words taken
    from a source differ from its target by at most half a document (more only
    if rows with equal ids straddle the boundary).
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("size", "source_size", "target", "repeats", "taken", "_source", "_spot", "_whole", "_edge")
    spot = F.xxhash64(F.lit(seed), F.col(id_col))
    sized = docs.select("*", word_count(F.col(text_col)).alias("size"), spot.alias("_spot"))
    small = sized.select(F.col(source_col).alias("_source"), "size", "_spot",
                         F.shiftright("_spot", 64 - RANGE_BITS).alias("_range")).checkpoint()
    ranges = small.groupBy("_source", "_range").agg(F.sum("size").alias("_words"))
    targets = source_targets(ranges.groupBy("_source").agg(F.sum("_words").alias("source_size")),
                             weights, share, max_epochs)
    plan = targets.withColumn("_whole", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
    plan = plan.withColumn("_part", F.col("target") - F.col("_whole") * F.col("source_size")).checkpoint()

    # Range in which the fractional pass ends, then the last document taken inside it.
    before = F.sum("_words").over(Window.partitionBy("_source").orderBy("_range")) - F.col("_words")
    same = lambda left, right: left["_source"].eqNullSafe(right["_source"])
    named = ranges.withColumn("_before", before)
    final = (named.join(plan.select("_source", "_part"), same(named, plan)).drop(plan["_source"])
             .filter((F.col("_before") <= F.col("_part")) & (F.col("_part") < F.col("_before") + F.col("_words")))
             .select("_source", "_range", "_before", "_part"))
    inside = small.join(final, same(small, final) & (small["_range"] == final["_range"])).drop(final["_source"], final["_range"])
    reached = F.sum("size").over(Window.partitionBy("_source").orderBy("_spot")) + F.col("_before")
    last = (inside.withColumn("_middle", reached - F.col("size") / 2)
            .groupBy("_source").agg(F.max(F.when(F.col("_middle") <= F.col("_part"), F.col("_spot"))).alias("_last"),
                                    F.first("_range").alias("_range")))
    edge = F.coalesce("_last", F.shiftleft("_range", 64 - RANGE_BITS) - 1)
    cuts = plan.join(last, same(plan, last), "left").select(
        plan["_source"], "source_size", "target", "_whole", F.when(F.col("_part") > 0, edge).alias("_edge"))
    extra = F.coalesce((F.col("_spot") <= F.col("_edge")).cast("long"), F.lit(0))
    known = plan.agg(F.count("*").alias("rows"), F.sum(F.length("_source")).alias("characters")).first()
    if known["rows"] <= FEW_SOURCES and (known["characters"] or 0) <= FEW_CHARACTERS:
        met = sized.join(F.broadcast(cuts), sized[source_col].eqNullSafe(cuts["_source"]))
    else:
        parts = cuts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        met = sized.join(parts, sized[source_col].eqNullSafe(parts["_source"])
                         & (F.pmod("_spot", F.lit(PARTS)).cast("int") == parts["_part"])).drop("_part")
    return (met.withColumn("repeats", F.col("_whole") + extra)
            .withColumn("taken", F.col("repeats") * F.col("size"))
            .drop("_source", "_whole", "_edge", "_spot"))
