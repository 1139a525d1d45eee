"""Data-quality checks.

A check returns its violating rows; no rows means it passes.  NULLs pass
every check except not-null, as in SQL constraints.

A suite (``TableChecks``, ``run_suite``) reads each table once.  Every row emits
what the checks need to know of it, and one aggregate over all tables counts the
violations: repeated keys and references without a parent need no join of their
own.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mawsim.operators.fact import utc_bounds

# Accepted status values (compared as exact text).
PAYMENT_STATUSES = ("paid", "pending", "refunded")
ORDER_STATUSES = ("delivered", "shipped", "processing", "cancelled", "pending")
SHIPMENT_STATUSES = ("delivered", "in_transit", "pending", "shipped")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, null_rows) for every column in ``cols``, from one aggregate."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.unpivot([], cols, "column_name", "null_rows")


def duplicate_values(df: DataFrame, value: Column) -> DataFrame:
    """(value, occurrences) for every non-NULL value that occurs more than once."""
    return (df.select(value.cast("string").alias("value")).filter(F.col("value").isNotNull())
            .groupBy("value").agg(F.count("*").alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def failed(df: DataFrame, tests: dict[str, Column]) -> DataFrame:
    """``df`` once for each named test that is false for the row, with the name as ``failed`` (NULL passes)."""
    names = F.array_compact(F.array(*[F.when(~passes, F.lit(name)) for name, passes in tests.items()]))
    return df.withColumn("failed", F.explode(names))


def orphans(child: DataFrame, child_key: Column, parent: DataFrame, parent_key: Column) -> DataFrame:
    """Child rows whose non-NULL key names no parent row.

    NULL keys are removed before the join, so an anonymous majority never
    lands in one partition of the anti-join.
    """
    keyed = child.withColumn("_fk", child_key).filter(F.col("_fk").isNotNull())
    parents = parent.select(parent_key.alias("_fk")).distinct()
    return keyed.join(parents, "_fk", "left_anti")


@dataclass
class TableChecks:
    """Declared checks of one table; ``references`` maps a column to the frame and column that must hold its values."""

    df: DataFrame
    unique: list[str]
    required: list[str] = field(default_factory=list)
    accepted: dict[str, tuple[str, ...]] = field(default_factory=dict)
    rules: dict[str, str] = field(default_factory=dict)
    references: dict[str, tuple[DataFrame, str]] = field(default_factory=dict)

    def names(self) -> list[tuple[str, str]]:
        """Kind and column of every check.  Unique columns are required, too."""
        return [*(("not_null", c) for c in [*self.unique, *self.required]), *(("unique", c) for c in self.unique),
                *(("accepted_values", c) for c in self.accepted), *(("relationship", c) for c in self.references),
                *(("expression", c) for c in self.rules)]

    def observations(self) -> DataFrame:
        """(kind, column_name, value, parent): violations by row, and the values that only a count can judge."""
        def seen(kind: str, column: str, when: Column, value: Column = F.lit(None)) -> Column:
            return F.when(when, F.struct(F.lit(kind).alias("kind"), F.lit(column).alias("column_name"),
                                         value.cast("string").alias("value"), F.lit(False).alias("parent")))

        def counted(kind: str, column: str) -> Column:
            return seen(kind, column, F.col(column).isNotNull(), F.col(column))

        rows = [*(seen("not_null", c, F.col(c).isNull()) for c in [*self.unique, *self.required]),
                *(counted("unique", c) for c in self.unique), *(counted("relationship", c) for c in self.references),
                *(seen("accepted_values", c, ~F.col(c).isin(*values)) for c, values in self.accepted.items()),
                *(seen("expression", c, ~F.expr(rule)) for c, rule in self.rules.items())]
        parents = [df.select(F.lit("relationship").alias("kind"), F.lit(c).alias("column_name"),
                             F.col(key).cast("string").alias("value"), F.lit(True).alias("parent"))
                   for c, (df, key) in self.references.items()]
        return union_all([self.df.select(F.inline(F.array_compact(F.array(*rows)))), *parents])


def run_suite(tables: dict[str, TableChecks]) -> DataFrame:
    """(kind, table_name, column_name, violations, passed) for every declared check."""
    spark = next(iter(tables.values())).df.sparkSession
    seen = union_all([t.observations().withColumn("table_name", F.lit(name)) for name, t in tables.items()])
    check = ["kind", "table_name", "column_name"]
    # Partial sums keep a very frequent value from filling one task.
    by_value = seen.groupBy(*check, "value").agg(F.count(F.when(~F.col("parent"), 1)).alias("rows"), F.max("parent").alias("known"))
    broken = (F.when(F.col("kind") == "unique", (F.col("rows") > 1).cast("long"))
              .when((F.col("kind") == "relationship") & F.col("known"), 0).otherwise(F.col("rows")))
    violations = by_value.groupBy(*check).agg(F.sum(broken).alias("violations"))
    declared = spark.createDataFrame([(kind, name, c) for name, t in tables.items() for kind, c in t.names()],
                                     "kind string, table_name string, column_name string")
    return (declared.join(violations, check, "left").withColumn("violations", F.coalesce("violations", F.lit(0).cast("long")))
            .withColumn("passed", F.col("violations") == 0))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each frame, as one union of global counts."""
    return union_all([df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"),
                                                                      "row_count")
                      for name, df in tables.items()])


def event_uplift(orders: DataFrame, window: tuple, baseline: tuple, ratio: float = 2.0) -> DataFrame:
    """Distinct orders in an event window against an equal-length baseline window.

    One pass over the orders of both ranges; passes when the window reaches
    ``ratio * max(baseline, 1)``.
    """
    time, order = F.col("order_date"), F.lower("order_id")
    # Ranges of the stored time, not of a computed day, so that the scan can skip the rest.
    (w_lo, w_hi), (b_lo, b_hi) = utc_bounds(*window), utc_bounds(*baseline)
    in_w, in_b = ((time >= F.lit(lo)) & (time < F.lit(hi)) for lo, hi in ((w_lo, w_hi), (b_lo, b_hi)))
    counted = (orders.filter(in_w | in_b)
               .agg(F.countDistinct(F.when(in_w, order)).alias("window_orders"),
                    F.countDistinct(F.when(in_b, order)).alias("baseline_orders")))
    return counted.withColumn(
        "passed", F.col("window_orders") >= F.lit(ratio) * F.greatest(F.col("baseline_orders"), F.lit(1)))
