"""Columns of mostly one value, counts past the integer range, and scores on bin edges."""

import numpy as np
from pyspark.sql import functions as F

from cohortlens.operators.calibration import probability_histogram
from cohortlens.operators.metrics import roc_auc_from_counts
from cohortlens.operators.prepare import parse_decimal
from cohortlens.operators.quantiles import column_quantiles, exact_quantiles


def test_quantiles_of_a_column_that_is_mostly_one_value(spark):
    values = [0.0] * 900 + [float(v) for v in range(-40, 60)]
    df = spark.createDataFrame([("x", v) for v in values], "feature string, value double")
    row = exact_quantiles(df, ["feature"], "value", [0.25, 0.5, 0.97]).first()
    assert [row["q0"], row["q1"], row["q2"]] == list(np.quantile(values, [0.25, 0.5, 0.97]))


def test_scores_on_edges_belong_to_the_upper_bin(spark):
    df = spark.createDataFrame([("m", k / 20) for k in range(21)], "m string, prob double")
    counts = {r["bin"]: (r["lo"], r["n"]) for r in probability_histogram(df, ["m"]).collect()}
    assert counts == {k: (k / 20, 2 if k == 19 else 1) for k in range(20)}


def test_auc_of_billions_of_rows(spark):
    half = 4_000_000_000
    df = spark.createDataFrame([("m", 0.9, half, 0), ("m", 0.1, 0, half)], "m string, score double, pos long, neg long")
    assert roc_auc_from_counts(df, ["m"]).first()["auc"] == 1.0


def test_only_decimal_text_is_a_number(spark):
    df = spark.createDataFrame([("\t0.5\n",), ("1d",), ("1e-3",)], "t string")
    assert [r[0] for r in df.select(parse_decimal(F.col("t"))).collect()] == [0.5, None, 0.001]


def test_quantiles_whose_bracket_misses(spark):
    df = spark.range(20_000).selectExpr("id % 2 AS k", "CAST(id * 7919 % 20011 AS DOUBLE) AS value")
    rows = df.toPandas()
    for r in exact_quantiles(df, ["k"], "value", [0.1, 0.5], accuracy=3).collect():
        assert [r["q0"], r["q1"]] == list(np.quantile(rows.value[rows.k == r["k"]], [0.1, 0.5]))


def test_quantiles_of_columns_by_class(spark):
    # values that differ in their last bits only, with an infinity, NaN and nulls
    close = [1.0 + i * 2.0**-52 for i in range(3000)]
    rows = [(i % 2, x, None if i % 3 else -float(i % 7)) for i, x in enumerate(close)] + [(None, float("-inf"), float("nan"))]
    found = column_quantiles(spark.createDataFrame(rows, "y int, x double, z double").repartition(5), ["x", "z"], [0.25, 0.5], "y")
    assert len(found) == 6 and found["x", None][:2] == (3001, float("-inf")) and np.isnan(found["z", None][2])
    for k in (0, 1):
        for column, at in (("x", 1), ("z", 2)):
            own = [r[at] for r in rows if r[0] == k and r[at] is not None]
            assert found[column, k] == (len(own), min(own), max(own), *np.quantile(own, [0.25, 0.5]))
