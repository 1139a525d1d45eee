"""Customer features and behavioural segmentation.

Features are one aggregate over the fact keyed by the hashed customer key (a
hot guest account is handled by partial aggregation; distinct orders are
counted through Spark's two-level distinct aggregation).  Scaling uses two
global aggregates, clustering is MLlib k-means, and segment numbers are made
stable by ordering clusters by mean spend.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mawsim.functions.columns import date_of_key

SEGMENT_FEATURES = ["recency_days", "frequency", "monetary", "aov", "discount_rate", "tenure_days"]


def customer_features(fact: DataFrame, today) -> DataFrame:
    """Recency, frequency, spend, units, discount, basket and tenure per customer key."""
    today = dt.date.fromisoformat(today) if isinstance(today, str) else today
    agg = fact.groupBy("customer_key").agg(
        F.countDistinct("order_id").alias("frequency"),
        F.sum("revenue").alias("monetary"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("discount").alias("total_discount"),
        date_of_key(F.min("date_key")).alias("first_order"),
        date_of_key(F.max("date_key")).alias("last_order"))
    monetary = F.col("monetary").cast("double")
    rate = F.col("total_discount").cast("double") / F.when(monetary > 0, monetary).otherwise(F.lit(1.0))
    return agg.select(
        "customer_key", "frequency", "monetary", "units", "total_discount", "first_order", "last_order",
        F.greatest(F.datediff(F.lit(today), "last_order"), F.lit(0)).alias("recency_days"),
        F.greatest(F.datediff("last_order", "first_order"), F.lit(0)).alias("tenure_days"),
        # Exact decimal quotient, so halves round to even on the true value.
        F.bround(F.try_divide(F.col("monetary"), F.col("frequency")), 2).cast("double").alias("aov"),
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), rate)).alias("discount_rate"))


def standardize(df: DataFrame, cols: list[str]) -> DataFrame:
    """Adds ``z_<col>``: (x - mean) / population std, NULL as 0, 0 for a constant column."""
    filled = df.fillna(0, subset=cols)
    stats = filled.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                       *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).first()
    out = filled
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        z = F.lit(0.0) if not s else (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
        out = out.withColumn(f"z_{c}", z)
    return out


def segment_customers(features: DataFrame, k: int = 4, restarts: int = 10, seed: int = 42,
                      cols: list[str] = SEGMENT_FEATURES) -> DataFrame:
    """Adds ``segment`` 0..k-1 from k-means on z-scored features.

    Runs ``restarts`` fits with seeds seed, seed+1, ... and keeps the lowest
    within-cluster cost; clusters are numbered by mean spend, highest first.
    """
    scaled = standardize(features, cols)
    vec = VectorAssembler(inputCols=[f"z_{c}" for c in cols], outputCol="_v").transform(scaled).checkpoint()
    best = None
    for i in range(restarts):
        model = KMeans(k=k, seed=seed + i, featuresCol="_v", predictionCol="_cluster").fit(vec)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    assigned = best[1].transform(vec).drop("_v", *[f"z_{c}" for c in cols])
    order = assigned.groupBy("_cluster").agg(F.avg(F.col("monetary").cast("double")).alias("_spend")).collect()
    ranking = sorted(order, key=lambda r: (-(r["_spend"] or 0.0), r["_cluster"]))
    mapping = F.create_map(*[x for i, r in enumerate(ranking) for x in (F.lit(r["_cluster"]), F.lit(i))])
    return assigned.withColumn("segment", mapping[F.col("_cluster")].cast("int")).drop("_cluster")


def segment_profiles(segmented: DataFrame, cols: list[str] = SEGMENT_FEATURES) -> DataFrame:
    """Size, feature means and share per segment, 1 place (halves to even), highest spend first."""
    filled = segmented.fillna(0, subset=cols)
    total = filled.agg(F.count("*").alias("_all"))
    per = filled.groupBy("segment").agg(F.count("*").alias("customers"),
                                        *[F.avg(F.col(c).cast("double")).alias(c) for c in cols])
    per = per.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
    return per.select("segment", "customers", *[F.bround(c, 1).alias(c) for c in cols],
                      F.bround(F.lit(100.0) * F.col("customers") / F.col("_all"), 1).alias("share_pct")
                      ).orderBy("segment")
