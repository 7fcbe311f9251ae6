"""Surrogate keys and global positions without a single-partition window.

A global ``row_number()`` moves every row into one task.  Instead the rows are
range-partitioned on the ordering, sorted within each partition and pinned
(checkpointed), each partition's row count is taken (one small row per
partition), and a row's position is its partition's offset plus its index
inside the partition.  Only the per-partition counts meet in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.session import materialize


def assign_keys(df: DataFrame, order_by: list[Column], key_col: str,
                offset: int = 0, num_partitions: int | None = None) -> DataFrame:
    """Add ``key_col`` = offset + 1, 2, ... following ``order_by``.

    ``order_by`` must be a total order over the rows (break ties explicitly),
    which makes the keys repeatable.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    tagged = materialize(ranged.withColumns({
        "_pid": F.spark_partition_id(),
        "_mid": F.monotonically_increasing_id(),
    }))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(key_col, (F.lit(offset) + F.col("_off") + inside + 1).cast("bigint"))
            .drop("_pid", "_mid", "_off"))


def assign_keys_bounded(df: DataFrame, order_by: list[Column], key_col: str,
                        offset: int = 0) -> DataFrame:
    """Keys for a frame whose size is bounded by reference data (states,
    ownership groups, hospital types): one ordered window is enough."""
    w = Window.orderBy(*order_by)
    return df.withColumn(key_col, (F.lit(offset) + F.row_number().over(w)).cast("bigint"))
