"""Business briefings: nested one-row summaries for a date range.

Rankings are small per-range aggregates gathered into arrays with a total
order (revenue descending, name ascending, NULL last), so the record is
reproducible and serialisable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mawsim.operators import reports


def _ranked(df: DataFrame, name: str, fields: list[str]) -> DataFrame:
    """One row holding ``df`` as an array of structs, revenue descending, then name (NULL last)."""
    entries = df.select(F.struct(-F.col("revenue").cast("double"), F.col(name).isNull(), F.col(name),
                                 *[F.col(f) for f in fields]).alias("e"))
    agg = entries.agg(F.sort_array(F.collect_list("e")).alias("_a"))
    keep = [name] + fields
    return agg.select(F.transform("_a", lambda e: F.struct(*[e[k].alias(k) for k in keep])).alias("items"))


def _one_row(*frames: DataFrame) -> DataFrame:
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(F.broadcast(f.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


def executive_snapshot(fact: DataFrame, dim_product: DataFrame, dim_channel: DataFrame, start, end) -> DataFrame:
    """KPIs, revenue by category and revenue by channel for [start, end] as one nested row."""
    kpis = reports.sales_kpis(fact, start, end).select(F.struct("revenue", "orders", "units", "aov").alias("kpis"))
    cats = _ranked(reports.top_categories(fact, dim_product, start, end), "category", ["revenue", "units"])
    chans = _ranked(reports.top_channels(fact, dim_channel, start, end), "channel_name", ["revenue"])
    return _one_row(kpis, cats.withColumnRenamed("items", "categories"),
                    chans.withColumnRenamed("items", "channels"))


def to_briefing_json(df: DataFrame) -> Column:
    """The whole row serialised as JSON."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]))
