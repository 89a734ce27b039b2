"""Order jobs: completed orders per product type per event-time minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.keyed import normalized_label
from eventide.sources.tables import read_table

ORDERS_PER_TYPE_PER_MINUTE_SQL = """WITH c AS (
  SELECT DISTINCT order_id, epoch_us(event_ts) // 60000000 AS m, unnest(list_distinct(product_types)) AS product_type
  FROM order_events WHERE lower(trim(status)) = 'completed')
SELECT make_timestamp(m * 60000000) AS window_start, make_timestamp((m + 1) * 60000000) AS window_end,
       product_type, count(DISTINCT order_id) AS orders
FROM c WHERE product_type IS NOT NULL GROUP BY m, product_type"""


def orders_per_type_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders per product type per event-time minute (distinct orders)."""
    completed = read_table(spark, data_dir, "order_events").where(normalized_label("status") == "completed")
    per_type = completed.select(
        "order_id", "event_ts", F.explode(F.array_distinct("product_types")).alias("product_type")
    ).where(F.col("product_type").isNotNull())
    windowed = per_type.withColumn("_w", F.window("event_ts", "1 minute"))
    distinct = windowed.select("_w", "product_type", "order_id").distinct()
    return (
        distinct.groupBy("_w", "product_type")
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(
            F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "product_type", "orders"
        )
    )
