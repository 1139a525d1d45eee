"""Streaming refresh, landing catch-up and daily manifests over tables split into many files."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mawsim.operators import fact as fact_ops
from mawsim.plans import reporting
from mawsim.sources.tables import read_source
from mawsim.streaming import jobs
from mawsim.streaming.landing import LandingTable
from mawsim.streaming.orders_refresh import StreamingFact

STREAMED = ("shop_orders", "order_lines")


@pytest.fixture(scope="module")
def split_sources(sf_small):
    """A copy of the small tables where orders and lines arrive as several files (lines first in name order)."""
    root = tempfile.mkdtemp(prefix="mawsim-stream-src-")
    for name in os.listdir(sf_small):
        table = name.removesuffix(".parquet")
        src = os.path.join(sf_small, name)
        if table in STREAMED:
            data = pq.read_table(src)
            out = os.path.join(root, name)
            os.makedirs(out)
            step = max(1, data.num_rows // 4)
            for i, start in enumerate(range(0, data.num_rows, step)):
                pq.write_table(data.slice(start, step), os.path.join(out, f"part-{i:03d}.parquet"))
        else:
            shutil.copy(src, os.path.join(root, name))
    return root


def _rows(df):
    return sorted(tuple(r) for r in df.select(*fact_ops.FACT_COLUMNS).collect())


def test_stream_equals_full_rebuild_and_survives_restart(spark, split_sources):
    root = tempfile.mkdtemp(prefix="mawsim-stream-")
    expected = _rows(reporting.fact_sales(spark, split_sources))
    job = StreamingFact(spark, split_sources, root)
    job.run(max_files_per_trigger=1)
    assert _rows(job.fact()) == expected
    # A restart from the checkpoints finds nothing new and changes nothing.
    StreamingFact(spark, split_sources, root).run(max_files_per_trigger=1)
    assert _rows(job.fact()) == expected
    runs = spark.read.parquet(job.run_log_path)
    arrived = sum(read_source(spark, split_sources, name).count() for name in STREAMED)
    assert runs.count() >= 4 and runs.agg(F.sum("rows_processed")).first()[0] == arrived


def test_batch_boundaries_do_not_matter(spark, split_sources):
    a = jobs.orders_stream_refresh(spark, split_sources, root=tempfile.mkdtemp(), max_files_per_trigger=3)
    b = jobs.orders_stream_refresh(spark, split_sources, root=tempfile.mkdtemp(), max_files_per_trigger=1)
    assert _rows(a) == _rows(b)


def test_a_late_line_recomputes_its_order_only(spark, split_sources, tmp_path):
    source = str(tmp_path / "source")
    shutil.copytree(split_sources, source)
    root = str(tmp_path / "state")
    job = StreamingFact(spark, source, root)
    job.run()
    line = next(r for r in read_source(spark, source, "order_lines").collect()
                if r["order_id"] == r["order_id"].lower() and job.fact().filter(F.col("order_id") == r["order_id"]).count())
    late = spark.createDataFrame([line, (*("made-up-line", line["order_id"]), *line[2:])], read_source(spark, source, "order_lines").schema)
    late.coalesce(1).write.mode("append").parquet(f"{source}/order_lines.parquet")
    job.run()
    newest = spark.read.parquet(job.touched_path).filter("batch = 1")
    assert {r["order_id"] for r in newest.collect()} == {line["order_id"]}
    assert _rows(job.fact()) == _rows(reporting.fact_sales(spark, source))
    # The same batch once more, as after a failure between writing and committing it.
    before, logged = _rows(job.fact()), spark.read.parquet(job.run_log_path).count()
    job.write_batch(newest.drop("batch").checkpoint(), 1)
    assert _rows(job.fact()) == before and spark.read.parquet(job.run_log_path).count() == logged == 2


def test_compacted_batches_give_the_same_fact(spark, split_sources, tmp_path):
    source = str(tmp_path / "source")
    shutil.copytree(split_sources, source)
    job = StreamingFact(spark, source, str(tmp_path / "state"))
    assert not job.compact()
    job.compact_after = 3
    job.run(max_files_per_trigger=1)
    before = _rows(job.fact())
    assert before == _rows(reporting.fact_sales(spark, source))
    assert spark.read.parquet(f"{job.root}/compactions").count() == 1 and not job.compact()
    # A table whose compaction never got into the log isn't read.
    spark.createDataFrame([("broken",)], "sale_key string").write.parquet(f"{job.root}/compacted/99")
    lines = read_source(spark, source, "order_lines")
    known = job.fact().select("order_id").limit(1)
    late = lines.join(known, "order_id").limit(1).withColumn("order_item_id", F.lit("made-up-line")).select(*lines.columns)
    spark.createDataFrame(late.collect(), lines.schema).coalesce(1).write.mode("append").parquet(f"{source}/order_lines.parquet")
    job.run()
    after = _rows(job.fact())
    assert len(after) == len(before) + 1 and after == _rows(reporting.fact_sales(spark, source))
    assert job.compact() and _rows(job.fact()) == after


def test_the_fact_stream_holds_no_state_in_memory(spark, sf_small, tmp_path):
    jobs.orders_stream_refresh(spark, sf_small, root=str(tmp_path / "state"))
    assert (tmp_path / "state/checkpoint/commits").exists() and not (tmp_path / "state/checkpoint/state").exists()


def test_the_stock_stream_holds_no_state_in_memory(spark, sf_small, tmp_path):
    jobs.live_stock_levels(spark, sf_small, root=str(tmp_path / "state"))
    assert (tmp_path / "state/checkpoint/commits").exists() and not (tmp_path / "state/checkpoint/state").exists()


def test_stock_levels_follow_the_stream_and_new_counts(spark, split_sources, tmp_path):
    from mawsim.streaming.jobs_sql import LIVE_STOCK_LEVELS_SQL
    from tests.oracle import assert_frames_match
    source, root = str(tmp_path / "source"), str(tmp_path / "state")
    shutil.copytree(split_sources, source)
    # An earlier count for all products, so that many orders come after it.
    stock = spark.read.parquet(f"{split_sources}/stock_levels.parquet")
    os.remove(f"{source}/stock_levels.parquet")
    old = F.lit(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    stock.withColumn("last_updated", old).toPandas().to_parquet(f"{source}/stock_levels.parquet", coerce_timestamps="us")
    levels = jobs.live_stock_levels(spark, source, root, max_files_per_trigger=1)
    whole = tmp_path / "whole"
    whole.mkdir()
    for name in os.listdir(source):
        table = spark.read.parquet(f"{source}/{name}")
        pq.write_table(table.toArrow(), str(whole / name))
    assert_frames_match(levels, LIVE_STOCK_LEVELS_SQL, str(whole))
    assert levels.filter("ordered_since > 0").count() > 5
    # Half of the products are counted anew; one more order line arrives.
    again = stock.withColumn("last_updated", F.when(F.crc32("product_id") % 2 == 0, F.lit(dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc))).otherwise(old))
    for folder in (source, str(whole)):
        again.toPandas().to_parquet(f"{folder}/stock_levels.parquet", coerce_timestamps="us")
    lines = read_source(spark, source, "order_lines")
    late = spark.createDataFrame([("made-up-line", *lines.first()[1:])], lines.schema).toArrow()
    pq.write_table(late, f"{source}/order_lines.parquet/part-999.parquet")
    pq.write_table(spark.read.parquet(f"{source}/order_lines.parquet").toArrow(), str(whole / "order_lines.parquet"))
    spark.catalog.clearCache()
    assert_frames_match(jobs.live_stock_levels(spark, source, root), LIVE_STOCK_LEVELS_SQL, str(whole))


def test_landing_catch_up_adds_each_order_once(spark, sf_small):
    feed = read_source(spark, sf_small, "shop_orders")
    table = LandingTable(spark, tempfile.mkdtemp(prefix="mawsim-landing-"))
    first = table.catch_up(feed, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    assert table.catch_up(feed, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)) == 0
    assert table.catch_up(feed, dt.datetime(2023, 6, 1, tzinfo=dt.timezone.utc)) == 0
    later = table.catch_up(feed, dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc))
    rows = table.rows()
    expected = (feed.filter(F.col("created_at") <= F.lit(dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)))
                .select(F.lower("order_id")).distinct().count())
    assert rows.count() == expected == first + later
    assert rows.select("order_id").distinct().count() == rows.count()
    assert rows.filter(F.col("order_id") != F.lower("order_id")).count() == 0


def test_daily_manifest_covers_whole_days(spark, sf_small):
    from mawsim.streaming.jobs_sql import BRONZE_DAILY_MANIFEST_SQL
    from tests.oracle import assert_frames_match
    path = os.path.join(tempfile.mkdtemp(prefix="mawsim-bronze-"), "manifests")
    rows = jobs.bronze_daily_manifest(spark, sf_small, path=path).collect()
    again = jobs.bronze_daily_manifest(spark, sf_small, path=path).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    orders = read_source(spark, sf_small, "shop_orders")
    assert sum(r["count"] for r in rows) == orders.select(F.lower("order_id")).distinct().count()
    assert all(r["count"] == len(r["order_ids"]) and r["order_ids"] == sorted(r["order_ids"]) for r in rows)
    assert_frames_match(jobs.read_manifests(spark, path), BRONZE_DAILY_MANIFEST_SQL, sf_small)


def test_arrival_count_as_stream_equals_batch(spark, split_sources):
    from mawsim.plans import refresh
    from mawsim.streaming.orders_refresh import count_arrivals
    since = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    batch = refresh.new_orders_since(spark, split_sources, since).first()["rows_processed"]
    root = tempfile.mkdtemp(prefix="mawsim-arrivals-")
    assert count_arrivals(spark, split_sources, root, since, max_files_per_trigger=1) == batch
    assert count_arrivals(spark, split_sources, root, since, max_files_per_trigger=1) == batch


def test_landing_job_matches_reference_sql(spark, sf_small):
    from mawsim.streaming.jobs_sql import ORDER_LANDING_CATCH_UP_SQL
    from tests.oracle import assert_frames_match
    landed = jobs.order_landing_catch_up(spark, sf_small, root=tempfile.mkdtemp(prefix="mawsim-landing-"))
    assert_frames_match(landed, ORDER_LANDING_CATCH_UP_SQL, sf_small)
