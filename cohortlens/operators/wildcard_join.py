"""Pairs of rows that don't contradict each other, where a missing value agrees with anything.

Two rows agree if they are equal in the columns that both have filled. Which columns those are follows
from the two rows' masks of filled columns. So each row is sent once for every mask that occurs beside
it, keyed by both masks and by its values in the columns they share. Rows with equal keys are exactly
the agreeing pairs, and rows that contradict each other never meet, however many share a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numeric import nan_to_null


def agreeing_pairs(rows: DataFrame, same: list[str], maybe: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """(first, second): structs of ``order`` and ``carry`` for every two agreeing rows.

    The columns ``same`` must be filled and equal, the columns ``maybe`` equal or missing in a row
    (NaN counts as missing). ``order`` must tell all rows apart; the lesser row comes first.
    """
    doubles = {f.name for f in rows.schema.fields if f.dataType.typeName() in ("double", "float")}
    values = [nan_to_null(c) + 0.0 if c in doubles else F.col(c) for c in maybe]  # -0.0 becomes 0.0
    mask = sum((F.when(v.isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, v in enumerate(values)), F.lit(0).cast("long"))
    held = rows.select(
        *[F.col(c).alias(f"_same{i}") for i, c in enumerate(same)],
        F.struct(*order, *carry).alias("_row"), F.struct(*[v.alias(f"v{i}") for i, v in enumerate(values)]).alias("_values"), mask.alias("_mask"),
    )
    group = [f"_same{i}" for i in range(len(same))]
    masks = held.groupBy(*group).agg(F.collect_set("_mask").alias("_masks"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    sent = held.join(masks, group).withColumn("_other", F.explode("_masks"))
    both = F.col("_mask").bitwiseAND(F.col("_other"))
    shared = [F.when(both.bitwiseAND(F.lit(1 << i)) != 0, F.col(f"_values.v{i}")) for i in range(len(maybe))]
    # nulls stand for columns that aren't compared; as text they are equal to each other
    key = F.to_json(F.struct(*[v.alias(f"v{i}") for i, v in enumerate(shared)]))
    sent = sent.select(*group, "_row", "_mask", "_other", key.alias("_key"))
    left = sent.where("_mask <= _other").withColumnRenamed("_row", "_a")
    right = sent.select(*group, F.col("_row").alias("_b"), F.col("_mask").alias("_other"), F.col("_other").alias("_mask"), "_key")
    # rows of one mask meet from both sides, rows of two masks from one
    met = left.join(right, [*group, "_mask", "_other", "_key"]).where("_mask < _other or _a < _b")
    return met.select(F.least("_a", "_b").alias("first"), F.greatest("_a", "_b").alias("second"))
