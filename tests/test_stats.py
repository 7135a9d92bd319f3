"""Class-difference tests against worked examples."""

import math

import numpy as np

from cohortlens.operators import stats
from cohortlens.operators.profile import class_moments
from cohortlens.operators.roles import Labelled


def _exact_sample(mean, sd, n, seed):
    z = np.random.default_rng(seed).normal(size=n)
    z = (z - z.mean()) / z.std(ddof=1)
    return mean + sd * z


def test_welch_worked_example(spark):
    # Made-up values with the stated means and sample sds, 500 per class.
    a = _exact_sample(13.983, 1.228, 500, 1)
    b = _exact_sample(10.499, 1.392, 500, 2)
    rows = [(0, float(v)) for v in a] + [(1, float(v)) for v in b]
    df = spark.createDataFrame(rows, "y int, x double")
    r = stats.welch_tests(Labelled(df, "y", ["x"])).first()
    assert math.isclose(r.t, 41.96, rel_tol=0.005)
    assert abs(r.log10_p - (-220.6)) < 0.1
    assert r.p == 10 ** r.log10_p or math.isclose(r.p, 10 ** r.log10_p, rel_tol=1e-9)


def test_chi_square_yates_worked_example(spark):
    # Counts [[20, 10], [10, 20]]: category 'a' has 20 of class 0 and 10 of class 1.
    rows = [("a", 0)] * 20 + [("a", 1)] * 10 + [("b", 0)] * 10 + [("b", 1)] * 20
    df = spark.createDataFrame(rows, "c string, y int")
    r = stats.chi_square_tests(Labelled(df, "y", [], ["c"])).first()
    assert math.isclose(r.statistic, 5.4, rel_tol=1e-12)
    assert r.dof == 1 and r.n_categories == 2
    assert math.isclose(r.p, 0.0201368, rel_tol=1e-5)


def test_no_testable_feature_gives_empty_result(spark):
    # One class only: nothing can be tested, and the result is empty rather than an error.
    df = spark.createDataFrame([(0, 1.0, "a"), (0, 2.0, "b")], "y int, x double, c string")
    assert stats.group_tests(Labelled(df, "y", ["x"], ["c"])).count() == 0


def test_moments_take_one_aggregate_whatever_the_features(spark, capsys):
    df = spark.createDataFrame([(0, 1.0, 2.0, None), (1, 3.0, 2.0, 5.0), (None, 5.0, 0.0, None)], "y int, a double, b double, c double")
    found = class_moments(df, "y", ["a", "b", "c"])
    every = {r.feature: (r.rows, r.n, r.mean, r["var"], r.zeros) for r in found.where("grp = 'all'").collect()}
    assert every == {"a": (3, 3, 3.0, 4.0, 0), "b": (3, 3, 4 / 3, every["b"][3], 1), "c": (3, 1, 5.0, None, 0)}
    found.explain()
    assert capsys.readouterr().out.count("partial_var_samp") == 1


def test_welch_takes_moments_that_are_there(spark):
    df = spark.range(300).selectExpr("CAST(id % 3 = 0 AS INT) AS y", "CAST(id * 37 % 101 AS DOUBLE) AS x", "SQRT(id) AS z")
    view = Labelled(df, "y", ["x", "z"])
    moments = class_moments(df, "y", ["x", "z"])
    given, own = (stats.welch_tests(view, *m).collect() for m in ([moments], []))
    assert [r.feature for r in given] == ["x", "z"]
    assert all(np.allclose(a[1:], b[1:], rtol=1e-9) for a, b in zip(given, own))
