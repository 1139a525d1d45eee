"""Declared data-quality checks over the raw, staged and gold tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mawsim.operators import governance, quality
from mawsim.operators.quality import ORDER_STATUSES, PAYMENT_STATUSES, SHIPMENT_STATUSES, TableChecks
from mawsim.plans.warehouse import Warehouse
from mawsim.sources.schemas import ID_COLUMNS, SOURCE_SCHEMAS
from mawsim.sources.tables import Sources, source_path

# Required (not-null) columns of the raw source tables.
REQUIRED_COLUMNS = {
    "shop_customers": ["customer_id", "email"],
    "shop_orders": ["order_id", "customer_id"],
    "order_lines": ["order_item_id", "order_id", "product_id"],
    "products": ["product_id", "sku"],
    "product_categories": ["category_id", "category_name"],
    "shipments": ["shipment_id"],
    "marketing_events": ["event_id"],
    "calendar_events": ["calendar_event_id"],
}
# Unique text columns compared exactly (identifiers compare lower-cased).
UNIQUE_TEXT_COLUMNS = {"products": ["sku"], "product_categories": ["category_name"]}
ACCEPTED_VALUES = [
    ("shop_orders", "payment_status", PAYMENT_STATUSES),
    ("shop_orders", "order_status", ORDER_STATUSES),
    ("shipments", "shipment_status", SHIPMENT_STATUSES),
]
# (child table, child column, parent table, parent column); ids compare lower-cased.
RELATIONSHIPS = [
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("shipments", "order_id", "shop_orders", "order_id"),
    ("marketing_events", "customer_id", "shop_customers", "customer_id"),
    ("stock_levels", "product_id", "products", "product_id"),
    ("products", "category_id", "product_categories", "category_id"),
]
# Row rules, each named by its SQL text.
ROW_RULES = {
    "shop_orders": ["total_amount >= 0", "discount_amount >= 0", "shipping_cost >= 0"],
    "order_lines": ["quantity > 0", "unit_price >= 0", "line_total >= 0"],
    "products": ["price_eur >= 0", "cost_eur >= 0"],
    "stock_levels": ["stock_quantity >= 0", "reorder_threshold >= 0"],
    "calendar_events": ["end_date >= start_date"],
    "shipments": ["delivery_date >= shipping_date"],
}
DEFAULT_FLOORS = {
    "shop_customers": 1000, "shop_orders": 5000, "calendar_events": 12,
    "stg_orders": 5000, "stg_customers": 1000,
    "fact_sales": 5000, "dim_product": 100, "dim_date": 365,
}


def null_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required raw columns that hold NULLs, with the count of NULL rows."""
    src = Sources(spark, source_dir)
    parts = [quality.null_counts(src[t], cols).select(F.lit(t).alias("table_name"), "column_name", "null_rows")
             for t, cols in REQUIRED_COLUMNS.items()]
    return quality.union_all(parts).filter(F.col("null_rows") > 0)


def duplicate_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values occurring more than once in the raw tables (ids lower-cased, replays included)."""
    src = Sources(spark, source_dir)
    parts = []
    for t in REQUIRED_COLUMNS:
        id_col = ID_COLUMNS[t]
        parts.append(quality.duplicate_values(src[t], F.lower(id_col))
                     .select(F.lit(t).alias("table_name"), F.lit(id_col).alias("column_name"), "value",
                             "occurrences"))
    for t, cols in UNIQUE_TEXT_COLUMNS.items():
        for c in cols:
            parts.append(quality.duplicate_values(src[t], F.col(c))
                         .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value",
                                 "occurrences"))
    return quality.union_all(parts)


def accepted_value_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose status lies outside its accepted set (a replayed row appears once)."""
    src = Sources(spark, source_dir)
    parts = []
    for t in dict.fromkeys(t for t, _, _ in ACCEPTED_VALUES):
        sets = {c: accepted for name, c, accepted in ACCEPTED_VALUES if name == t}
        bad = quality.failed(src[t], {c: F.col(c).isin(*accepted) for c, accepted in sets.items()})
        value = F.coalesce(*[F.when(F.col("failed") == c, F.col(c)) for c in sets])
        parts.append(bad.select(F.lit(t).alias("table_name"), F.col("failed").alias("column_name"),
                                F.lower(ID_COLUMNS[t]).alias("row_id"), value.alias("value")))
    return quality.union_all(parts).distinct()


def orphan_reference_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows whose foreign key names no parent (NULL keys pass)."""
    src = Sources(spark, source_dir)
    parts = []
    for child, c_col, parent, p_col in RELATIONSHIPS:
        bad = quality.orphans(src[child], F.lower(c_col), src[parent], F.lower(p_col))
        parts.append(bad.select(F.lit(child).alias("child_table"), F.lit(c_col).alias("child_column"),
                                F.lower(ID_COLUMNS[child]).alias("row_id"),
                                F.col("_fk").alias("missing_value")))
    return quality.union_all(parts).distinct()


def row_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking the declared row rules (NULL operands pass)."""
    src = Sources(spark, source_dir)
    parts = [quality.failed(src[t], {rule: F.expr(rule) for rule in rules})
             .select(F.lit(t).alias("table_name"), F.col("failed").alias("rule"), F.lower(ID_COLUMNS[t]).alias("row_id"))
             for t, rules in ROW_RULES.items()]
    return quality.union_all(parts).distinct()


def row_count_floors(spark: SparkSession, source_dir: str, floors: dict[str, int] | None = None) -> DataFrame:
    """Row counts of key raw, staged and gold tables against minimum floors."""
    floors = {**DEFAULT_FLOORS, **(floors or {})}
    wh = Warehouse(spark, source_dir)
    objects = {
        "shop_customers": wh.src.shop_customers, "shop_orders": wh.src.shop_orders,
        "calendar_events": wh.src.calendar_events, "stg_orders": wh.stg_orders,
        "stg_customers": wh.stg_customers, "fact_sales": wh.fact_sales,
        "dim_product": wh.dim_product, "dim_date": wh.dim_date,
    }
    counts = quality.row_counts({k: v for k, v in objects.items() if k in floors})
    minimums = spark.createDataFrame(list(floors.items()), "table_name string, minimum bigint")
    return (counts.join(F.broadcast(minimums), "table_name")
            .select("table_name", "row_count", "minimum",
                    (F.col("row_count") >= F.col("minimum")).alias("passed")))


def event_uplift_check(spark: SparkSession, source_dir: str,
                       window=(dt.date(2025, 2, 28), dt.date(2025, 3, 13)),
                       baseline=(dt.date(2024, 10, 1), dt.date(2024, 10, 14)), ratio: float = 2.0) -> DataFrame:
    """Orders in an event window (default: the 2025 pre-Eid al-Fitr rush) against a baseline."""
    return quality.event_uplift(Sources(spark, source_dir).shop_orders, window, baseline, ratio)


def _stored_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Every source table with the schema its files really have, undeclared columns included."""
    return {name: spark.read.parquet(source_path(source_dir, name)) for name in SOURCE_SCHEMAS}


def pii_column_guard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal-data columns of every source table (no rows: the table may feed models)."""
    return governance.pii_columns(spark, _stored_tables(spark, source_dir))


def quality_checks(wh: Warehouse) -> DataFrame:
    """The declared suite over staged and gold tables: one result row per check."""
    staged = {"shop_customers": wh.stg_customers, "shop_orders": wh.stg_orders, "order_lines": wh.stg_order_lines,
              "products": wh.stg_products, "product_categories": wh.stg_categories, "shipments": wh.stg_shipments,
              "marketing_events": wh.stg_marketing_events, "calendar_events": wh.stg_calendar_events}
    required = {"shop_customers": ["email"], "shop_orders": ["customer_id"], "order_lines": ["order_id", "product_id"]}
    tables = {t: TableChecks(df, [ID_COLUMNS[t], *UNIQUE_TEXT_COLUMNS.get(t, [])], required.get(t, []),
                             {c: accepted for name, c, accepted in ACCEPTED_VALUES if name == t}) for t, df in staged.items()}
    tables |= {
        "dim_customer": TableChecks(wh.dim_customer, ["customer_key", "customer_id"]),
        "dim_product": TableChecks(wh.dim_product, ["product_key", "product_id"]),
        "dim_date": TableChecks(wh.dim_date, ["date_key", "date"]),
        "dim_channel": TableChecks(wh.dim_channel, ["channel_key", "channel_name"]),
        "dim_calendar_event": TableChecks(wh.dim_calendar_event, ["calendar_event_key", "calendar_event_id"]),
        "fact_sales": TableChecks(
            wh.fact_sales, ["sale_key"], ["order_id", "customer_key", "product_key", "date_key"], rules={"revenue": "revenue >= 0"},
            references={"customer_key": (wh.dim_customer, "customer_key"), "product_key": (wh.dim_product, "product_key"),
                        "date_key": (wh.dim_date, "date_key")}),
    }
    return quality.run_suite(tables)


def quality_check_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the declared suite, log one row per check, and report the results.

    Results are appended to the check log under the job's working folder, so
    pass rates can be followed over time.
    """
    from mawsim.plans.refresh import run_quality_suite
    return run_quality_suite(spark, source_dir)


def governance_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Governance tags of every column of every source table (also attached as metadata)."""
    return governance.governance_catalog(spark, _stored_tables(spark, source_dir))
