"""Declared schemas of the shop's raw source tables and monitoring logs.

Sources are always read with these schemas, never inferred, so a changed
export fails loudly instead of silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "product_categories": _schema(
        ("category_id", T.StringType()),
        ("category_name", T.StringType()),
        ("created_at", T.TimestampType()),
    ),
    "calendar_events": _schema(
        ("calendar_event_id", T.StringType()),
        ("event_name", T.StringType()),
        ("event_type", T.StringType()),
        ("start_date", T.DateType()),
        ("end_date", T.DateType()),
    ),
    "shop_customers": _schema(
        ("customer_id", T.StringType()),
        ("email", T.StringType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("country", T.StringType()),
        ("city", T.StringType()),
        ("consent_marketing", T.BooleanType()),
        ("acquisition_source", T.StringType()),
        ("created_at", T.TimestampType()),
        ("updated_at", T.TimestampType()),
    ),
    "products": _schema(
        ("product_id", T.StringType()),
        ("sku", T.StringType()),
        ("product_name", T.StringType()),
        ("category_id", T.StringType()),
        ("price_eur", MONEY),
        ("cost_eur", MONEY),
        ("seasonality_tag", T.StringType()),
        ("created_at", T.TimestampType()),
        ("updated_at", T.TimestampType()),
    ),
    "stock_levels": _schema(
        ("inventory_id", T.StringType()),
        ("product_id", T.StringType()),
        ("stock_quantity", T.IntegerType()),
        ("reorder_threshold", T.IntegerType()),
        ("last_updated", T.TimestampType()),
    ),
    "shop_orders": _schema(
        ("order_id", T.StringType()),
        ("customer_id", T.StringType()),
        ("order_date", T.TimestampType()),
        ("total_amount", MONEY),
        ("discount_amount", MONEY),
        ("shipping_cost", MONEY),
        ("payment_status", T.StringType()),
        ("order_status", T.StringType()),
        ("acquisition_channel", T.StringType()),
        ("created_at", T.TimestampType()),
    ),
    "order_lines": _schema(
        ("order_item_id", T.StringType()),
        ("order_id", T.StringType()),
        ("product_id", T.StringType()),
        ("quantity", T.IntegerType()),
        ("unit_price", MONEY),
        ("line_total", MONEY),
    ),
    "shipments": _schema(
        ("shipment_id", T.StringType()),
        ("order_id", T.StringType()),
        ("carrier", T.StringType()),
        ("tracking_number", T.StringType()),
        ("shipping_date", T.DateType()),
        ("delivery_date", T.DateType()),
        ("shipment_status", T.StringType()),
    ),
    "marketing_events": _schema(
        ("event_id", T.StringType()),
        ("customer_id", T.StringType()),
        ("source", T.StringType()),
        ("campaign_name", T.StringType()),
        ("event_type", T.StringType()),
        ("event_timestamp", T.TimestampType()),
    ),
    "pipeline_runs": _schema(
        ("run_id", T.StringType()),
        ("dag_id", T.StringType()),
        ("status", T.StringType()),
        ("rows_processed", T.IntegerType()),
        ("started_at", T.TimestampType()),
        ("ended_at", T.TimestampType()),
        ("error_message", T.StringType()),
        ("run_at", T.TimestampType()),
        ("created_at", T.TimestampType()),
    ),
    "model_metrics": _schema(
        ("metric_id", T.LongType()),
        ("measured_at", T.TimestampType()),
        ("model_version", T.StringType()),
        ("drift_score", T.DoubleType()),
        ("n_drifted", T.IntegerType()),
        ("n_features", T.IntegerType()),
        ("target_drift", T.DoubleType()),
        ("mape", T.DoubleType()),
        ("rmse", T.DoubleType()),
        ("report_path", T.StringType()),
        ("breached", T.BooleanType()),
        ("note", T.StringType()),
    ),
    "retrain_events": _schema(
        ("event_id", T.LongType()),
        ("occurred_at", T.TimestampType()),
        ("model_version", T.StringType()),
        ("current_mape", T.DoubleType()),
        ("new_mape", T.DoubleType()),
        ("promoted", T.BooleanType()),
        ("reason", T.StringType()),
    ),
}

# The first column of every source table is its identifier.
ID_COLUMNS = {name: schema.fields[0].name for name, schema in SOURCE_SCHEMAS.items()}
