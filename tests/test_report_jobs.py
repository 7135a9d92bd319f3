"""Search-log, comparison and attribution jobs against reference SQL, plus laws."""

import math

import pytest
from pyspark.sql import functions as F


def test_normalize_reads_only_clean_decimals(spark):
    from cohortlens.operators.prepare import parse_decimal

    # Made-up metric text covering the accepted and rejected forms.
    texts = [" 0.5 ", "1.2e-03", "-3", ".5", "1,2", "nan", "N/A", "-", "", None, "1e999", "inf", "0x1p3", "1d"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal(F.col("t"))).collect()]
    assert got == [0.5, 1.2e-3, -3.0, 0.5] + [None] * 10
