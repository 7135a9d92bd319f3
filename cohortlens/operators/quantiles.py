"""Exact and approximate quantiles, of the columns of a table or of long-form values.

Quantiles of columns (``column_quantiles``) are found by narrowing: a pass counts the values of each
column in about a thousand ranges, and the next one looks only into those that hold a wanted rank.
Tasks sort and count arrays, and pass on these counts alone. Sixty million different values
take four passes, rounded ones fewer.

For long-form values:

``percentile`` in Spark is exact but keeps every distinct value of a group in
one task's memory, which does not hold for continuous columns at scale. Exact
quantiles here are found in two passes that only shuffle small tables:

1. ``percentile_approx`` brackets each target rank: the sketch's rank error is at
   most n / accuracy, so the values at ranks q -/+ 2 / accuracy enclose it.
2. One pass counts the values below each bracket and every distinct value inside it
   (about 4n / accuracy of them). Running totals of these counts give the exact order statistics.

If a bracket ever misses its rank, the second pass is repeated for it over the full range, so
results are always exact. The driver only holds one row per (group, quantile).
Interpolation between order statistics follows the usual "linear" definition:
position h = (n - 1) q, value x[floor h] + (h - floor h) (x[ceil h] - x[floor h]).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the task function so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Only decides how the work is divided: a finer sketch takes longer and leaves fewer values to rank.
DEFAULT_ACCURACY = 10_000
#: Ranges that a pass over columns tells apart, and rows that a task sorts at once.
RANGES = 1024
ROWS_AT_ONCE = 200_000


def _lerp(lo: float, hi: float, t: float) -> float:
    # Same arithmetic as numpy's linear interpolation, so results agree bit for bit.
    diff = hi - lo
    return hi - diff * (1.0 - t) if t >= 0.5 else lo + diff * t


def exact_quantiles(
    long_df: DataFrame,
    keys: list[str],
    value: str,
    probs: list[float],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """One row per key group: ``keys``, ``n``, ``min``, ``max`` and ``q0``, ``q1``, ... for ``probs``.

    Null values are ignored; a group with no values is absent. Groups must be few
    (one per feature and class, say): one row per group passes through the driver.
    """
    spark = long_df.sparkSession
    vals = long_df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    margin = 2.0 / accuracy
    bracket_probs: list[float] = []
    for p in probs:
        bracket_probs += [max(0.0, p - margin), min(1.0, p + margin)]

    stats = vals.groupBy(*keys).agg(
        F.count("_v").alias("_n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", bracket_probs, accuracy).alias("_br"),
    ).collect()
    if not stats:
        return spark.createDataFrame([], _result_schema(long_df, keys, probs))

    rows = []
    for r in stats:
        for i, p in enumerate(probs):
            h = (r["_n"] - 1) * p
            rows.append(tuple(r[k] for k in keys) + (i, math.floor(h), math.ceil(h), r["_br"][2 * i], r["_br"][2 * i + 1]))
    picked = _order_statistics(vals, keys, rows)
    everything = (-math.inf, math.nan)  # NaN is above all other values
    missed = [r[:-2] + everything for r in rows if None in picked.get(r[: len(keys) + 1], ())]
    if missed:
        picked |= _order_statistics(vals, keys, missed)

    n_of = {tuple(r[k] for k in keys): r["_n"] for r in stats}
    ends = {tuple(r[k] for k in keys): (r["_min"], r["_max"]) for r in stats}
    out: dict[tuple, list] = {k: [None] * len(probs) for k in n_of}
    for (*k, i), (lo, hi) in picked.items():
        h = (n_of[tuple(k)] - 1) * probs[i]
        out[tuple(k)][i] = _lerp(lo, hi, h - math.floor(h))
    result_rows = [k + (n_of[k],) + ends[k] + tuple(v) for k, v in out.items()]
    return spark.createDataFrame(result_rows, _result_schema(long_df, keys, probs))


def _order_statistics(vals: DataFrame, keys: list[str], brackets: list[tuple]) -> dict[tuple, tuple]:
    """The values at two ranks for each (keys..., i, low rank, high rank, a, b); None for a rank outside [a, b]."""
    fields = [T.StructField("_i", T.IntegerType()), T.StructField("_lo_rank", T.LongType()), T.StructField("_hi_rank", T.LongType())]
    fields += [T.StructField("_a", T.DoubleType()), T.StructField("_b", T.DoubleType())]
    table = F.broadcast(vals.sparkSession.createDataFrame(brackets, T.StructType([vals.schema[k] for k in keys] + fields)))
    side = F.when(F.col("_v") < F.col("_a"), -1).when(F.col("_v") > F.col("_b"), 1).otherwise(0)
    # equal values count as one row, and so do all below or above the bracket
    counts = (
        vals.join(table, keys)
        .select(*keys, "_i", side.alias("_side"), F.when(side == 0, F.col("_v")).alias("_v"))
        .groupBy(*keys, "_i", "_side", "_v")
        .agg(F.count(F.lit(1)).alias("_same"))
    )
    upto = Window.partitionBy(*keys, "_i").orderBy("_side", "_v").rowsBetween(Window.unboundedPreceding, 0)
    holds = lambda rank: (F.col("_end") - F.col("_same") <= F.col(rank)) & (F.col(rank) < F.col("_end"))
    found = (
        counts.withColumn("_end", F.sum("_same").over(upto))
        .join(table, [*keys, "_i"])
        .groupBy(*keys, "_i")
        .agg(F.max(F.when(holds("_lo_rank"), F.col("_v"))).alias("_x_lo"), F.max(F.when(holds("_hi_rank"), F.col("_v"))).alias("_x_hi"))
        .collect()
    )
    return {tuple(r[k] for k in keys) + (r["_i"],): (r["_x_lo"], r["_x_hi"]) for r in found}


def _result_schema(long_df: DataFrame, keys: list[str], probs: list[float]) -> T.StructType:
    return T.StructType(
        [long_df.schema[k] for k in keys]
        + [T.StructField("n", T.LongType()), T.StructField("min", T.DoubleType()), T.StructField("max", T.DoubleType())]
        + [T.StructField(f"q{i}", T.DoubleType()) for i in range(len(probs))]
    )


def approx_quantiles(
    long_df: DataFrame,
    keys: list[str],
    value: str,
    probs: list[float],
    accuracy: int = 10_000,
) -> DataFrame:
    """``percentile_approx`` per group: each result is an input value whose rank is
    within n / accuracy of the target. One pass, bounded memory per group."""
    agg = long_df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), probs, accuracy).alias("_q"),
    )
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])


def _ordered(x: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of the given doubles, NaN last; ``_double`` turns one back."""
    bits = np.where(np.isnan(x), np.nan, x + 0.0).view(np.int64)
    return np.where(bits < 0, bits ^ np.int64(2**63 - 1), bits)


def _double(key: int) -> float:
    return float(np.int64(key if key >= 0 else key ^ (2**63 - 1)).view(np.float64))


def _large_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= ROWS_AT_ONCE:
            yield pa.Table.from_batches(held).combine_chunks()
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def _range_counts(data: DataFrame, asked: list[tuple]) -> dict[tuple, tuple]:
    """For each (column, class or None for all rows, least, greatest ordered value): how many values each range
    between these holds, and its least and greatest one. Ranges without values are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = [np.array([low + (high - low + 1) * i // RANGES for i in range(RANGES + 1)]) for _, _, low, high in asked]
        n = np.zeros((len(asked), RANGES), np.int64)
        least, greatest = np.full(n.shape, 2**63 - 1), np.full(n.shape, -(2**63))
        for rows in _large_batches(batches):
            of_class, column = rows.column(rows.num_columns - 1).to_numpy(), None
            for i, (c, k, low, high) in enumerate(asked):
                if c != column:
                    column, values = c, rows.column(c)
                    there = values.is_valid().to_numpy()
                    keys, classes = _ordered(values.to_numpy()[there]), of_class[there]
                own = np.sort(keys[(keys >= low) & (keys <= high) & (True if k is None else classes == k)])
                at = np.searchsorted(own, edges[i])
                full = np.flatnonzero(np.diff(at))
                n[i] += np.diff(at)
                least[i, full] = np.minimum(least[i, full], own[at[full]])
                greatest[i, full] = np.maximum(greatest[i, full], own[at[full + 1] - 1])
        i, part = np.nonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (i, part, n[i, part], least[i, part], greatest[i, part])], ["i", "part", "n", "least", "greatest"])

    counts = data.mapInArrow(count, "i long, part long, n long, least long, greatest long").groupBy("i", "part")
    found = counts.agg(F.sum("n").alias("n"), F.min("least").alias("least"), F.max("greatest").alias("greatest")).toArrow().sort_by([("i", "ascending"), ("part", "ascending")])
    i, *rest = [found[c].to_numpy() for c in ("i", "n", "least", "greatest")]
    ends = np.searchsorted(i, np.arange(len(asked) + 1))
    return {ask: tuple(v[a:b] for v in rest) for ask, a, b in zip(asked, ends, ends[1:]) if a < b}


def column_quantiles(df: DataFrame, columns: list[str], probs: list[float], by: str | None = None) -> dict[tuple, tuple]:
    """{(column, class): (n, min, max, *values at ``probs``)}, exact; class None is for all rows.

    ``by`` names a column of whole numbers with few different ones, the classes. Nulls are ignored,
    and columns without values in a class are absent.
    """
    classes = [] if by is None else [r[0] for r in df.where(F.col(by).isNotNull()).select(F.col(by).cast("long")).distinct().collect()]
    of_class = F.lit(None) if by is None else F.col(by)
    data = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)], of_class.cast("long").alias("class"))
    whole = [int(_ordered(np.array([x]))[0]) for x in (-np.inf, np.nan)]
    found = _range_counts(data, [(c, k, *whole) for c in range(len(columns)) for k in [None, *sorted(classes)]])
    ends = {ask[:2]: (int(n.sum()), _double(least[0]), _double(greatest[-1])) for ask, (n, least, greatest) in found.items()}
    ranks = {(*ask[:2], end((ends[ask[:2]][0] - 1) * p)): ask for ask in found for p in probs for end in (math.floor, math.ceil)}
    wanted, values = {key: (ask, key[2]) for key, ask in ranks.items()}, {}
    while wanted:
        closer = {}
        for key, (ask, rank) in wanted.items():
            n, least, greatest = found[ask]
            upto = np.cumsum(n)
            at = np.searchsorted(upto, rank, "right")
            if least[at] == greatest[at]:
                values[key] = _double(least[at])
            else:
                closer[key] = (*ask[:2], int(least[at]), int(greatest[at])), rank - int(upto[at] - n[at])
        wanted = closer
        found = _range_counts(data, sorted({ask for ask, _ in wanted.values()}, key=lambda ask: (ask[0], ask[2], ask[3], str(ask[1])))) if wanted else {}

    def at(c: int, k: int | None, p: float) -> float:
        h = (ends[c, k][0] - 1) * p
        return _lerp(values[c, k, math.floor(h)], values[c, k, math.ceil(h)], h - math.floor(h))

    return {(columns[c], k): (*ends[c, k], *[at(c, k, p) for p in probs]) for c, k in ends}
