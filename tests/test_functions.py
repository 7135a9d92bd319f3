"""Column helpers: the seeded hash and its buckets."""

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.hashing import hash_bucket, seeded_hash


def test_seeded_hash_known_value(spark):
    row = spark.createDataFrame([(7,)], "k long").select(seeded_hash(42, "k").alias("h")).first()
    assert row.h == 378345120718761312


def test_hash_buckets_follow_hash_order(spark):
    df = spark.range(2000).select(seeded_hash(42, F.col("id")).alias("h"))
    rows = df.select("h", hash_bucket(F.col("h"), 8).alias("b")).orderBy("h").collect()
    buckets = [r.b for r in rows]
    assert buckets == sorted(buckets) and 0 <= min(buckets) and max(buckets) < 256


def test_tails_stay_accurate_for_large_samples():
    import math

    from cohortlens.functions.distributions import log_chi2_upper, log_student_t_two_sided

    assert math.exp(log_chi2_upper(1e9, 1e9)) == pytest.approx(0.5, abs=1e-4)
    assert math.exp(log_chi2_upper(3.841458820694124, 1)) == pytest.approx(0.05, rel=1e-12)
    assert math.exp(log_student_t_two_sided(1.959963984540054, 1e9)) == pytest.approx(0.05, rel=1e-6)
    # two degrees of freedom have a closed form
    assert math.exp(log_student_t_two_sided(3, 2)) == pytest.approx(1 - 3 / math.sqrt(11), rel=1e-13)
