"""Global ordering helpers that stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_offsets(df: DataFrame, order_col: str, size_col: str,
                    out_col: str = "offset", partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``size_col`` over all rows whose ``order_col``
    is smaller.  ``order_col`` must be unique.

    The rows are range-partitioned on ``order_col``; each range computes its
    local running sum and total, and only the per-range totals (one row per
    range, bounded by the partition count) are combined in one place.  The
    range assignment is checkpointed so both uses see the same ranges.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, F.col(order_col))
              .withColumn("_range", F.spark_partition_id())
              .checkpoint())
    in_range = Window.partitionBy("_range").orderBy(order_col)
    local = ranged.withColumn(
        "_local", F.coalesce(F.sum(size_col).over(
            in_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    totals = ranged.groupBy("_range").agg(F.sum(size_col).alias("_total"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_range", F.coalesce(F.sum("_total").over(before), F.lit(0))
                           .alias("_start"))
    return (local.join(F.broadcast(starts), "_range")
            .withColumn(out_col, (F.col("_start") + F.col("_local")).cast("long"))
            .drop("_range", "_local", "_start"))
