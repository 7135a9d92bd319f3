"""Paired loss tests against reference SQL and a worked example."""

import math

import pytest

from cohortlens.operators.paired import paired_loss_tests
from cohortlens.plans.scores import PAIRED_LOSSES_SQL, family_loss_tests
from tests.helpers import assert_frames_match, duckdb_frame, spark_frame


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = family_loss_tests(spark, data_dir)
    assert found.where("t is not null and (log10_p is null or log10_p > 0 or isnan(log10_p) or log10_p = double('-inf'))").count() == 0
    assert_frames_match(spark_frame(found.drop("p", "log10_p")), duckdb_frame(data_dir, PAIRED_LOSSES_SQL), rel=1e-7)


def test_worked_example(spark):
    e = math.exp
    rows = [(1, "a", s, 1, e(-x)) for s, x in ((1, 1.0), (2, 2.0), (3, 3.0), (4, 0.5))] + [(1, "b", s, 1, e(-0.5)) for s in (1, 2, 3)]
    rows += [(1, "c", 9, 1, 0.5), (1, "b", 1, 1, e(-0.5)), (1, "b", 4, 1, None), (2, "a", 1, 0, 0.5), (2, "b", 1, 0, 0.5)]
    found = paired_loss_tests(spark.createDataFrame(rows, "run int, m string, s int, label int, prob double"), "run", "m", "s")
    one, two = sorted(found.collect())
    # differences 0.5, 1.5 and 2.5: mean 1.5, deviation 1; with two degrees of freedom p = 1 - t / sqrt(t^2 + 2)
    t = 1.5 * math.sqrt(3)
    assert one[:4] == (1, "a", "b", 3) and math.isclose(one.t, t) and math.isclose(one.p, 1 - t / math.sqrt(t * t + 2))
    assert two[:4] == (2, "a", "b", 1) and (two.t, two.p, two.log10_p) == (None, None, None)
