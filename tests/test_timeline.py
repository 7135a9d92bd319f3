"""Joins along time against reference SQL, and odd cases of the as-of join."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.asof import as_of_join
from cohortlens.plans import scores, timeline
from cohortlens.plans.reference import reference_sql
from tests.helpers import assert_frames_match, duckdb_frame, spark_frame


@pytest.mark.parametrize("job", [timeline.intake_with_panels, timeline.site_scorecard], ids=lambda j: j.__name__)
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, job, which):
    data_dir = request.getfixturevalue(which)
    expected = duckdb_frame(data_dir, reference_sql(job.__name__))
    assert_frames_match(spark_frame(job(spark, data_dir)), expected, rel=1e-9, abs_=1e-12)


def test_sites_add_up_to_the_scorecard(spark, sf_small):
    by_site = timeline.site_scorecard(spark, sf_small).groupBy("run_id", "family").agg(F.sum("n").alias("n"))
    assert sorted(by_site.collect()) == sorted(scores.model_scorecard(spark, sf_small).select("run_id", "family", "n").collect())


def test_as_of_join_takes_the_best_known_row(spark):
    day = lambda n: n and dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    left = [("a", day(n), n) for n in (1, 5, 40, 400)] + [("b", day(9), 0), (None, day(9), 1), ("a", None, 2), ("a", day(5), 3)]
    right = [("a", day(5), 2, "x"), ("a", day(20), 7, "y"), ("a", day(20), 7, "y"), ("a", day(30), 1, "z"), ("c", day(1), 9, "w"), (None, day(1), 9, "v"), ("a", None, 99, "u")]
    found = as_of_join(
        spark.createDataFrame(left, "k string, t timestamp, match int"), spark.createDataFrame(right, "k string, t timestamp, rank int, name string"),
        "k", "t", "t", ["rank"], ["name"], slot="week",
    ).toDF("k", "t", "n", "found")
    got = {(r.k, r.n): r.found and r.found.name for r in found.collect()}
    assert got == {("a", 1): None, ("a", 5): "x", ("a", 40): "y", ("a", 400): "y", ("b", 0): None, (None, 1): None, ("a", 2): None, ("a", 3): "x"}
