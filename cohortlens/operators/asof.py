"""As-of join: each row meets the best row of another table that was known at its time.

Both tables are merged along time within each key, and the best row so far is carried
as a running maximum, so no pairs are formed. Keys with very many rows are cut into time
slots: the best row before each slot comes from a small table of slot maxima, and only
what happens inside a slot is ordered row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def as_of_join(
    left: DataFrame, right: DataFrame, on: str, left_time: str, right_time: str, rank: list[str], carry: list[str], slot: str = "month"
) -> DataFrame:
    """All rows and columns of ``left``, with ``match``: a struct of ``rank`` and ``carry`` columns of ``right``.

    Among the rows of ``right`` with the same ``on`` and a ``right_time`` up to ``left_time``
    the one with the greatest ``rank`` (compared column by column) is taken; ``match`` is
    null without one. Rows of ``right`` equal in ``rank`` should be copies; of others the
    greater ``carry`` counts. A null key or time matches nothing. ``slot`` is the unit of time
    (as for date_trunc) by which busy keys are cut.
    """
    mine = left.select(F.col(on).alias("_on"), F.col(left_time).alias("_time"), F.struct(*left.columns).alias("_row"))
    theirs = right.where(F.col(on).isNotNull() & F.col(right_time).isNotNull())
    theirs = theirs.select(F.col(on).alias("_on"), F.col(right_time).alias("_time"), F.struct(*rank, *carry).alias("_best"))
    both = mine.unionByName(theirs, allowMissingColumns=True).withColumn("_slot", F.date_trunc(slot, "_time"))

    earlier = Window.partitionBy("_on").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = both.where("_time is not null and _on is not null").groupBy("_on", "_slot").agg(F.max("_best").alias("_most"))
    before = slots.select("_on", "_slot", F.max("_most").over(earlier).alias("_before"))

    # rows known at the very time count, so they come first
    so_far = Window.partitionBy("_on", "_slot").orderBy("_time", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = both.withColumn("_best", F.max("_best").over(so_far)).where("_row is not null")
    known = F.when(F.col("_on").isNotNull() & F.col("_time").isNotNull(), F.greatest("_before", "_best"))
    return placed.join(before, ["_on", "_slot"], "left").select("_row.*", known.alias("match"))
