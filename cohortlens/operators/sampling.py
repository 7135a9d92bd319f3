"""Repeatable splits, folds, resampling and samples.

All randomness is a seeded MD5 hash of the row key (see ``functions.hashing``),
so a retried task, a lost executor or a different partitioning reproduces the
same split, folds and draws. Ranks within a class use the bucketed ranking of
``operators.ranking``: a class holding most rows still spreads over many tasks.
Only class counts (one number per class) are brought to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.hashing import hash_bucket, seeded_hash
from cohortlens.operators.profile import binary_entropy
from cohortlens.operators.ranking import rank_within

# Rows per bucket window in the bucketed ranks; the bucket count grows with the data.
ROWS_PER_BUCKET = 1_000_000


def bucket_bits(rows: int) -> int:
    """Hash-bucket bits so that each bucket holds about ROWS_PER_BUCKET rows (at least 2**8 buckets)."""
    return int(min(24, max(8, math.ceil(math.log2(max(1, rows) / ROWS_PER_BUCKET + 1)) + 8)))


def class_sizes(df: DataFrame, label: str) -> dict:
    """Rows per class; the only numbers the split logic needs on the driver."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def test_quotas(sizes: dict, test_size: float) -> dict:
    """Test rows per class: ceil(test_size * n) in total, floor(share) per class,
    leftovers to the largest fractional parts, ties to the smaller class value."""
    n = sum(sizes.values())
    n_test = int(math.ceil(test_size * n))
    exact = {c: n_test * k / n for c, k in sizes.items()}
    quota = {c: int(math.floor(v)) for c, v in exact.items()}
    left = n_test - sum(quota.values())
    order = sorted(sizes, key=lambda c: (-(exact[c] - quota[c]), c))
    for c in order[:left]:
        quota[c] += 1
    return quota


def _per_class(label: str, values: dict, default=None) -> Column:
    expr = None
    for c, v in values.items():
        cond = F.col(label) == F.lit(c)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def stratified_split(
    df: DataFrame, label: str, key: str, test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split`` ('train' / 'test'), ``class_rank`` and ``train_rank``.

    Within each class rows are ranked by (md5 hash of '<seed>:<key>', key); the
    lowest-ranked rows, as many as the class's test quota, form the test set.
    ``train_rank`` numbers the class's training rows from 0 in the same order.
    """
    sizes = class_sizes(df, label)
    quotas = test_quotas(sizes, test_size)
    bits = bucket_bits(max(sizes.values()) if sizes else 0)
    hashed = df.withColumn("_h", seeded_hash(seed, key))
    ranked = rank_within(hashed, [label], [F.col("_h"), F.col(key)], hash_bucket(F.col("_h"), bits), "class_rank")
    quota = _per_class(label, quotas, 0)
    return (
        ranked.withColumn("split", F.when(F.col("class_rank") < quota, F.lit("test")).otherwise(F.lit("train")))
        .withColumn("train_rank", F.when(F.col("split") == "train", F.col("class_rank") - quota))
        .drop("_h")
    )


def stratified_folds(split: DataFrame, k: int = 5) -> DataFrame:
    """Training rows with ``fold`` = training rank within class mod k, so each
    class's fold sizes differ by at most one."""
    return split.where(F.col("split") == "train").withColumn("fold", F.pmod(F.col("train_rank"), F.lit(k)).cast("int"))


def oversample(
    train: DataFrame, label: str, key: str, seed: int = 42, rank_col: str = "train_rank"
) -> DataFrame:
    """Every training row once with ``copy_no`` 0, plus minority rows drawn with
    replacement until the classes are equal.

    Draw j picks minority row number (hash of '<seed>:draw:<j>' mod n_minority);
    draws are generated by ``range`` and joined to the minority rows on their
    training rank, so nothing is collected. ``copy_no`` numbers the draws of each
    source row from 1. ``rank_col`` must number each class's rows from 0.
    """
    sizes = class_sizes(train, label)
    base = train.withColumn("copy_no", F.lit(0))
    if len(sizes) < 2:
        return base
    minority = min(sizes, key=lambda c: (sizes[c], c))
    majority_n = max(sizes.values())
    n_min = sizes[minority]
    deficit = majority_n - n_min
    if deficit == 0:
        return base
    spark = train.sparkSession
    draws = spark.range(deficit).select(
        F.col("id").alias("_draw"),
        F.pmod(seeded_hash(f"{seed}:draw", F.col("id")), F.lit(n_min)).alias("_pick"),
    )
    pool = train.where(F.col(label) == F.lit(minority))
    copies = pool.join(draws, pool[rank_col] == draws["_pick"])
    w = Window.partitionBy(key).orderBy("_draw")
    copies = copies.withColumn("copy_no", F.row_number().over(w)).drop("_draw", "_pick")
    return base.unionByName(copies)


def class_balance(df: DataFrame, label: str) -> tuple[float, float]:
    """(imbalance percent, clipped binary entropy in bits) of a 0/1 label."""
    row = df.agg(
        F.avg(F.col(label).cast("double")).alias("q"),
    ).select(
        (F.lit(100.0) * F.least("q", 1 - F.col("q")) / F.greatest("q", 1 - F.col("q"))).alias("imb"),
        binary_entropy(F.col("q")).alias("h"),
    ).first()
    return row["imb"], row["h"]


def needs_rebalance(
    imbalance_pct: float, entropy_bits: float, max_imbalance_pct: float = 40.0, min_entropy_bits: float = 0.65
) -> bool:
    """Oversample when the imbalance percent or the entropy is strictly below its limit."""
    return imbalance_pct < max_imbalance_pct or entropy_bits < min_entropy_bits


def balanced_weights(train: DataFrame, label: str) -> DataFrame:
    """Add ``weight`` = n / (classes * n_class), computed on the rows given."""
    sizes = class_sizes(train, label)
    n = sum(sizes.values())
    weights = {c: n / (len(sizes) * k) for c, k in sizes.items()}
    return train.withColumn("weight", _per_class(label, weights).cast("double"))


def sample_rows(df: DataFrame, key: str, n: int = 200, seed: int = 42) -> DataFrame:
    """min(n, rows) rows uniformly without replacement: the n smallest seeded
    hashes. A top-n (TakeOrderedAndProject) never sorts the whole table."""
    h = seeded_hash(f"{seed}:sample", key)
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def shuffle_rows(df: DataFrame, key: str, seed: int = 42, rank_col: str = "row_no") -> DataFrame:
    """Seeded permutation: ``row_no`` is the rank by (hash of '<seed>:shuffle:<key>', key)."""
    hashed = df.withColumn("_h", seeded_hash(f"{seed}:shuffle", key))
    bits = bucket_bits(df.count())
    ranked = rank_within(hashed, [], [F.col("_h"), F.col(key)], hash_bucket(F.col("_h"), bits), rank_col)
    return ranked.drop("_h")


def union_labelled(frames: dict[str, DataFrame], tag: str = "split") -> DataFrame:
    """Tag each frame with its name and stack them, keeping duplicates."""
    out = None
    for name, frame in frames.items():
        tagged = frame.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
