"""Ranks and running sums that stay parallel when the partition key is coarse.

A window partitioned by a binary label (or by one model's scores) puts every row
of a class into one task. Instead the ordering key is cut into buckets that are
monotone in it (the top bits of a seeded hash, or a grid over the score range):

1. total each (partition, bucket),
2. take running offsets over that small bucket table,
3. join the offsets back and finish with a window inside each (partition, bucket).

Step 3's windows hold about n / buckets rows each, so the work spreads over as
many tasks as there are buckets. The bucket table is bounded by
(distinct partition values) x (buckets); Spark's adaptive execution broadcasts it
when its measured size is below the broadcast threshold and sort-merges otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame,
    partition_cols: list[str],
    order_cols: list[str | Column],
    bucket: Column,
    rank_col: str = "rank",
) -> DataFrame:
    """Add a 0-based ``rank_col``: the position of each row within its partition
    by ``order_cols`` (which must make the order total). ``bucket`` must be
    non-decreasing along ``order_cols``."""
    staged = df.withColumn("_bucket", bucket)
    counts = staged.groupBy(*partition_cols, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    w_off = (
        Window.partitionBy(*partition_cols)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = counts.select(
        *partition_cols, "_bucket", (F.sum("_cnt").over(w_off) - F.col("_cnt")).alias("_offset")
    )
    w = Window.partitionBy(*partition_cols, "_bucket").orderBy(*order_cols)
    return (
        staged.join(offsets, [*partition_cols, "_bucket"])
        .withColumn(rank_col, F.col("_offset") + F.row_number().over(w) - 1)
        .drop("_bucket", "_offset")
    )


def running_totals(
    df: DataFrame,
    partition_cols: list[str],
    order_col: str,
    sum_cols: list[str],
    bucket: Column,
    descending: bool = False,
    suffix: str = "_cum",
) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` along ``order_col`` within each
    partition; ``order_col`` must be unique within a partition (aggregate ties
    first). Also adds ``idx<suffix>``: the 0-based position of the row.
    ``bucket`` must be monotone in ``order_col`` in the same direction."""
    staged = df.withColumn("_bucket", bucket)
    totals = staged.groupBy(*partition_cols, "_bucket").agg(
        F.count(F.lit(1)).alias("_cnt"), *[F.sum(c).alias(f"_t_{c}") for c in sum_cols]
    )
    b_order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    w_off = Window.partitionBy(*partition_cols).orderBy(b_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = totals.select(
        *partition_cols,
        "_bucket",
        (F.sum("_cnt").over(w_off) - F.col("_cnt")).alias("_o_cnt"),
        *[(F.sum(f"_t_{c}").over(w_off) - F.col(f"_t_{c}")).alias(f"_o_{c}") for c in sum_cols],
    )
    o_order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w = (
        Window.partitionBy(*partition_cols, "_bucket")
        .orderBy(o_order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = staged.join(offsets, [*partition_cols, "_bucket"])
    out = out.withColumn(f"idx{suffix}", F.col("_o_cnt") + F.count(F.lit(1)).over(w) - 1)
    for c in sum_cols:
        out = out.withColumn(f"{c}{suffix}", F.col(f"_o_{c}") + F.sum(c).over(w))
    return out.drop("_bucket", "_o_cnt", *[f"_o_{c}" for c in sum_cols])


def score_bucket(score: Column, n_buckets: int = 4096) -> Column:
    """Grid bucket of a score, monotone in the score for any finite value."""
    return F.floor(score * F.lit(float(n_buckets))).cast("long")
