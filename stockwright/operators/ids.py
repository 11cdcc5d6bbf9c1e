"""Dense global ranks without funnelling rows through one task.

Rows are range-partitioned on the order columns, ranked inside each range,
and shifted by the row counts of the ranges before them. Only the per-range
counts (one row per partition) meet in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def global_rank(df: DataFrame, order_cols: list[str], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: 1-based position of each row in ``order_cols`` order.

    Ties get distinct consecutive ranks, so callers pass a unique ordering.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).withColumn("_pid", F.spark_partition_id())
    # Range bounds come from a sample, so the partitioning is materialised once
    # and both the per-range counts and the row numbers read that one copy.
    local = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_cols)))
    local = cut_lineage(local)
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_c").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(rank_col, (F.col("_off") + F.col("_rn")).cast("long")).drop("_pid", "_rn", "_off")


def carry_forward(df: DataFrame, order_col: str, value_col: str) -> DataFrame:
    """Each null of ``value_col`` replaced by the last value before it in ``order_col`` order; null before the first.

    Every range looks back over its own rows, and then takes what the ranges
    before it ended with, one row per range.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, order_col).withColumn("_pid", F.spark_partition_id()))
    ends = ranged.where(F.col(value_col).isNotNull()).groupBy("_pid").agg(F.max_by(value_col, order_col).alias("_end"))
    ends = ranged.select("_pid").distinct().join(ends, "_pid", "left")
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("_pid", F.last("_end", ignorenulls=True).over(before).alias("_end"))
    own = F.last(value_col, ignorenulls=True).over(Window.partitionBy("_pid").orderBy(order_col))
    return ranged.withColumn(value_col, own).join(F.broadcast(ends), "_pid").withColumn(value_col, F.coalesce(value_col, "_end")).drop("_pid", "_end")


def rank_within(df: DataFrame, group_col: str, order_cols: list[str], seq_col: str = "seq") -> DataFrame:
    """Add ``seq_col``: 0-based position of each row within its ``group_col`` in ``order_cols`` order.

    A global rank over ``(group, order)`` less each group's first rank, so a
    group holding a large share of the rows is still ranked by many tasks.
    """
    ranked = global_rank(df, [group_col, *order_cols], "_g")
    firsts = ranked.groupBy(group_col).agg(F.min("_g").alias("_g0"))
    out = ranked.join(firsts, group_col).withColumn(seq_col, (F.col("_g") - F.col("_g0")).cast("long"))
    return out.drop("_g", "_g0")
