"""Available stock per product, kept current while orders stream in.

Every order line counts once: in the batch that first knows both the line and its
order.  A batch adds its lines to the levels that the batch before it published.
Only products that were counted anew in stock since then are added up again, from
the stored lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mawsim.session import work_dir
from mawsim.sources import sinks
from mawsim.streaming.orders_refresh import OrderStream, staged_lines, staged_orders

SOLD = "product_id string, created_at timestamp, quantity int, batch bigint"
LEVELS = "product_id string, last_updated timestamp, ordered_since bigint, batch bigint"


class StockLevels(OrderStream):
    job = "live_stock_levels"

    def stock(self) -> DataFrame:
        """The newest stock row of each product."""
        row = F.struct("last_updated", F.lower("inventory_id").alias("_id"), "stock_quantity", "reorder_threshold")
        newest = self.wh.src.stock_levels.groupBy(F.lower("product_id").alias("product_id")).agg(F.max(row).alias("_row"))
        return newest.select("product_id", "_row.last_updated", "_row.stock_quantity", "_row.reorder_threshold")

    def _stored(self, name: str, schema: str) -> DataFrame:
        return sinks.read_or_empty(self.spark, f"{self.root}/{name}", T.StructType.fromDDL(schema))

    def _newest(self, before: int | None = None) -> DataFrame:
        """Levels of the newest batch (before ``before``)."""
        levels = self._stored("levels", LEVELS)
        if before is not None:
            levels = levels.filter(F.col("batch") < before)
        last = levels.agg(F.max("batch")).first()[0]
        return levels.filter(F.col("batch") == (-1 if last is None else last)).drop("batch")

    def apply(self, touched: DataFrame, batch_id: int) -> None:
        ordered = lambda rows: staged_lines(rows).join(staged_orders(rows).select("order_id", "order_status", "created_at"), "order_id")
        fresh = ordered(touched)
        if batch_id > 0:
            fresh = fresh.join(ordered(touched.filter(F.col("batch") < batch_id)).select("order_item_id"), "order_item_id", "left_anti")
        sold = fresh.filter(F.coalesce(F.lower("order_status") != "cancelled", F.lit(True)))
        sinks.overwrite(sold.select("product_id", "created_at", "quantity"), f"{self.root}/sold/batch={batch_id}")
        lines = self._stored("sold", SOLD).filter(F.col("batch") <= batch_id)

        stock, known = self.stock().select("product_id", "last_updated"), self._newest(batch_id)
        after = lambda rows, products: (
            rows.join(products, "product_id").filter(F.col("created_at") > F.col("last_updated"))
            .groupBy("product_id").agg(F.sum("quantity").alias("_sold")))
        counted = stock.join(known, ["product_id", "last_updated"], "left_semi")
        recounted = stock.join(known, ["product_id", "last_updated"], "left_anti")
        new = after(lines.filter(F.col("batch") == batch_id), counted)
        if not recounted.isEmpty():
            new = new.unionByName(after(lines, recounted))
        levels = (stock.join(known, ["product_id", "last_updated"], "left").join(new, "product_id", "left")
                  .select("product_id", "last_updated",
                          (F.coalesce("ordered_since", F.lit(0)) + F.coalesce("_sold", F.lit(0))).cast("bigint").alias("ordered_since")))
        sinks.overwrite(levels, f"{self.root}/levels/batch={batch_id}")

    def levels(self) -> DataFrame:
        """Stock, units ordered since it was counted, and whether to reorder."""
        ordered = F.coalesce("ordered_since", F.lit(0).cast("bigint"))
        available = F.col("stock_quantity") - ordered
        return self.stock().join(self._newest(), ["product_id", "last_updated"], "left").select(
            "product_id", "stock_quantity", ordered.alias("ordered_since"), available.alias("available"), "reorder_threshold",
            (available <= F.col("reorder_threshold")).alias("reorder"))


def live_stock_levels(spark: SparkSession, source_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the order feeds to their end and return the stock levels published last."""
    job = StockLevels(spark, source_dir, root or work_dir(spark, source_dir, "stock_stream_by_row"))
    job.run(max_files_per_trigger)
    return job.levels()
