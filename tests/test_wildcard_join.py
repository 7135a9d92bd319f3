"""Pairs of rows in which missing values agree with anything: reference SQL and every pair compared."""

import itertools
import math
import random

import pytest

from cohortlens.operators.wildcard_join import agreeing_pairs
from cohortlens.plans.intake import reentered_forms
from cohortlens.plans.reference import reference_sql
from tests.helpers import assert_frames_match, duckdb_frame, spark_frame


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(spark_frame(reentered_forms(spark, data_dir)), duckdb_frame(data_dir, reference_sql("reentered_forms")))


def test_equals_comparing_every_pair(spark):
    rng = random.Random(7)
    doubles = [None, math.nan, 0.0, -0.0, 1.5]
    rows = [(i, rng.choice([1, 1, 1, 2, None]), rng.choice([None, 0, 1]), rng.choice(doubles), rng.choice([None, "", "a"])) for i in range(120)]
    frame = spark.createDataFrame(rows, "id int, g int, a int, b double, c string")
    found = [(r.first.id, r.second.id) for r in agreeing_pairs(frame, ["g"], ["a", "b", "c"], ["id"], ["g"]).collect()]

    def missing(v):
        return v is None or v != v

    def agree(p, q):
        return p[1] is not None and p[1] == q[1] and all(missing(v) or missing(w) or v == w for v, w in zip(p[2:], q[2:]))

    assert sorted(found) == [(p[0], q[0]) for p, q in itertools.combinations(rows, 2) if agree(p, q)]
    assert agreeing_pairs(frame.limit(0), ["g"], ["a"], ["id"], []).count() == 0
