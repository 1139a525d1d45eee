"""Publishing the fact, purging old rows and the stored catalogue as whole jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mawsim.operators.catalogue import DESCRIPTIONS
from mawsim.plans import publishing, refresh, reporting, retention
from mawsim.plans.warehouse import Warehouse

RANGE = (dt.date(2024, 11, 15), dt.date(2025, 1, 10))


def test_failed_check_leaves_the_published_fact(spark, sf_small, monkeypatch):
    lines = publishing.publish_sales_fact(spark, sf_small).collect()
    before = publishing.published_fact(spark, sf_small)
    published = {r["month"]: r["line_count"] for r in lines if r["outcome"] == "published"}
    months = before.groupBy(F.trunc(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"), "month")).count().collect()
    assert published == {r[0]: r[1] for r in months}
    whole = Warehouse.fact_sales.func
    for broken in (lambda wh: whole(wh).unionByName(whole(wh)), lambda wh: whole(wh).limit(10),
                   lambda wh: whole(wh).withColumn("customer_key", F.lit(None).cast("string"))):
        monkeypatch.setattr(Warehouse, "fact_sales", property(broken))
        with pytest.raises(publishing.FactCheckError):
            publishing.publish_sales_fact(spark, sf_small)
        assert publishing.published_fact(spark, sf_small).count() == before.count() == sum(published.values())


def test_reports_read_the_published_fact(spark, sf_small):
    publishing.publish_sales_fact(spark, sf_small)
    same = lambda job, *days: sorted(map(str, job(spark, sf_small, *days).collect())) == sorted(
        map(str, job(spark, sf_small, *days, published=True).collect()))
    assert all(same(job) for job in (reporting.daily_revenue, reporting.top_products, reporting.revenue_by_event))
    assert all(same(job, *RANGE) for job in (reporting.sales_kpis, reporting.revenue_by_day, reporting.top_categories, reporting.top_channels))
    plan = publishing.published_fact(spark, sf_small, *RANGE)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
    with pytest.raises(LookupError, match="no sales fact"):
        publishing.published_fact(spark, "/nowhere")


def test_second_purge_finds_nothing(spark, sf_small):
    first = {r["table_name"]: r for r in retention.retention_purge(spark, sf_small).collect()}
    assert any(r["purged_rows"] for r in first.values())
    folder = retention.retained_tables(spark, sf_small)
    second = {r["table_name"]: r for r in retention.retention_purge(spark, folder).collect()}
    assert all(r["purged_rows"] == 0 and r["kept_rows"] == first[t]["kept_rows"] for t, r in second.items())


def test_customers_stay_as_long_as_something_names_them(spark):
    old, new = dt.datetime(2000, 1, 1), dt.datetime(2020, 1, 1)
    table = lambda rows, columns: spark.createDataFrame(rows, columns)
    tables = {
        "shop_customers": table([("A", old), ("b", old), ("c", old), ("d", new), ("e", None)], "customer_id string, updated_at timestamp"),
        "shop_orders": table([("O1", "a", new), ("o2", "b", old), ("o2", "b", old)], "order_id string, customer_id string, order_date timestamp"),
        "marketing_events": table([("c", new), (None, new), ("b", old)], "customer_id string, event_timestamp timestamp"),
        "order_lines": table([("l1", "o1"), ("l2", "O2"), ("l3", "absent")], "order_item_id string, order_id string"),
        "shipments": table([("s1", "O2"), ("s2", None)], "shipment_id string, order_id string")}
    kept = retention.remaining_rows(tables, {t: dt.date(2010, 1, 1) for t in tables})
    first = {t: sorted(r[0] or "" for r in df.collect()) for t, df in kept.items()}
    assert first == {"shop_customers": ["A", "c", "d", "e"], "shop_orders": ["O1"], "marketing_events": ["", "c"],
                     "order_lines": ["l1", "l3"], "shipments": ["s2"]}
    assert kept["shop_customers"].columns == tables["shop_customers"].columns


def test_catalogue_is_read_from_the_written_tables(spark, sf_small):
    rows = refresh.gold_catalogue(spark, sf_small).collect()
    found = {(r["table_name"], r["column_name"]): r for r in rows}
    fact = Warehouse(spark, sf_small).fact_sales
    event = found["fact_sales", "calendar_event_key"]
    assert (event["row_count"], event["null_count"]) == (fact.count(), fact.filter("calendar_event_key is null").count())
    assert {k for k, r in found.items() if r["pii"]} == {("dim_customer", "customer_id"), ("fact_sales", "customer_key")}
    assert {k[0] for k in found} == set(DESCRIPTIONS) and all(len(r["description"].split()) > 2 or r["column_name"] == "year" for r in rows)


def test_export_reports_the_rows_of_every_object(spark, sf_small, tmp_path):
    rows = {r["table_name"]: r["row_count"] for r in refresh.lake_export(spark, sf_small, str(tmp_path)).collect()}
    assert set(rows) == set(refresh.GOLD_OBJECTS)
    assert all(spark.read.parquet(f"{tmp_path}/{name}").count() == n for name, n in rows.items())
