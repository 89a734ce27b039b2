"""Layout jobs: each changes how rows are spread over partitions and reports the
invariants that matter (rows kept, partitions per key, rows per partition)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.layout import gather, rebalance, replicate, rescale, save_partitioned_by_key, with_partition_id
from eventide.plans.common import event_records
from eventide.plans.events import parsed_events_sql
from eventide.plans.words import word_totals
from eventide.session import new_run_dir
from eventide.sources.tables import read_table

PARTITION_BY_KEY_SQL = f"""WITH {parsed_events_sql('normalized')}
SELECT key, count(*) AS records, 1::INTEGER AS partitions FROM ok GROUP BY key"""

REPLICATE_SQL = """SELECT channel_id, CAST(i AS INTEGER) AS part_index, channel_name, kind, declared_lag_ms
FROM channels, range(4) r(i)"""

GATHER_SQL = r"""WITH tokens AS (
  SELECT unnest(regexp_split_to_array(lower(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                                      '[ \t\n\x0B\f\r]+')) AS word
  FROM text_lines WHERE line IS NOT NULL),
t AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word)
SELECT 1::INTEGER AS partitions, count(*) AS total_rows, sum(cnt)::BIGINT AS total_cnt FROM t"""


def partition_by_key_job(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Parsed records saved in hash partitions by key; per key, its records and partitions used.

    The counts are taken from the saved table, where they need no shuffle.
    """
    records = event_records(spark, data_dir, "normalized", job="partition_by_key")
    placed = with_partition_id(save_partitioned_by_key(records, f"{new_run_dir(spark, 'partition_by_key')}/by_key", n, "key"))
    return placed.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("partition_id").cast("int").alias("partitions")
    )


def rescale_job(spark: SparkSession, data_dir: str, targets: tuple[int, ...] = (4, 64)) -> DataFrame:
    """Event lines shrunk and grown to each target partition count, with what resulted."""
    lines = read_table(spark, data_dir, "event_lines")
    results = []
    for n in targets:
        placed = rescale(lines, n)
        # Empty partitions count too: a table can have fewer rows than partitions.
        partitions = placed.rdd.getNumPartitions()
        results.append(
            placed.agg(F.count(F.lit(1)).alias("total_rows")).select(
                F.lit(n).cast("int").alias("target_partitions"), F.lit(partitions).cast("int").alias("partitions"), "total_rows"
            )
        )
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def gather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and total count of the word totals, gathered into one partition, and the partitions used.

    Each partition of the word totals is summed up first, as only a small result may be gathered.
    """
    totals = with_partition_id(word_totals(spark, data_dir)).groupBy("partition_id")
    sums = totals.agg(F.count(F.lit(1)).alias("rows"), F.sum("cnt").alias("cnt")).drop("partition_id")
    return with_partition_id(gather(sums)).agg(
        F.count_distinct("partition_id").cast("int").alias("partitions"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("total_rows"),
        F.sum("cnt").alias("total_cnt"),
    )


def replicate_job(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Every channel row copied to each of ``n`` partitions, tagged with the partition."""
    channels = read_table(spark, data_dir, "channels")
    copies = replicate(channels, n)
    return copies.select(
        "channel_id", F.col("part_index").cast("int").alias("part_index"), "channel_name", "kind", "declared_lag_ms"
    )


def rebalance_job(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Event lines dealt round-robin over ``n`` partitions and written one file each.

    Reports the partition count, total rows and the fewest and most rows in a written
    file, read back from the output folder.
    """
    path = f"{new_run_dir(spark, 'rebalance')}/lines"
    rebalance(read_table(spark, data_dir, "event_lines"), n).write.parquet(path)
    written = spark.read.parquet(path).withColumn("_file", F.input_file_name())
    per_file = written.groupBy("_file").agg(F.count(F.lit(1)).alias("rows"))
    return per_file.agg(
        F.lit(n).cast("int").alias("n_partitions"),
        F.sum("rows").alias("total_rows"),
        F.min("rows").alias("min_rows"),
        F.max("rows").alias("max_rows"),
    )
