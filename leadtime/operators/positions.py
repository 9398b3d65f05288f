"""Exact 1-based positions within groups, without gathering a group in one task.

``row_number()`` over ``partitionBy(key)`` sends every row of a key to one
task.  Here the rows are range-partitioned on (key, order columns), so a key
holding a large share of the rows spans many partitions; each partition
counts its rows per key, and a prefix sum over those counts (a table of one
row per partition and key) gives every partition its offset within the key.
The numbered rows are checkpointed so that both uses read one numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadtime.session import shared_dir


def positions(df: DataFrame, key: str, order: list[str], partitions: int | None = None,
              first_of: str | None = None) -> DataFrame:
    """``df`` with ``position`` (1-based within ``key`` by ``order``) and ``group_rows``.

    ``order`` must make rows unique within a key.  With ``first_of`` the
    result also has ``group_first``, the minimum of that column in the key.
    """
    spark = df.sparkSession
    n = partitions or max(1, spark.sparkContext.defaultParallelism * 2)
    shared_dir(spark)
    numbered = (
        df.repartitionByRange(n, key, *order)
        .sortWithinPartitions(key, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
        .checkpoint()
    )
    aggs = [F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")]
    if first_of:
        aggs.append(F.min(first_of).alias("_part_first_of"))
    counts = numbered.groupBy("_part", key).agg(*aggs)
    by_part = Window.partitionBy(key).orderBy("_part")
    whole = Window.partitionBy(key)
    cols = [
        "_part",
        key,
        "_first",
        (F.sum("_n").over(by_part) - F.col("_n")).alias("_offset"),
        F.sum("_n").over(whole).alias("group_rows"),
    ]
    if first_of:
        cols.append(F.min("_part_first_of").over(whole).alias("group_first"))
    offsets = counts.select(*cols)
    placed = numbered.join(offsets, ["_part", key])
    return placed.withColumn("position", F.col("_offset") + F.col("_local") - F.col("_first") + 1).drop(
        "_part", "_local", "_first", "_offset"
    )
