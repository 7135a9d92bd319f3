"""Automatic-width histograms against numpy's 'auto' rule, plus edge cases."""

import numpy as np
import pandas as pd
import pytest

from cohortlens.operators import profile
from cohortlens.operators.roles import Labelled
from cohortlens.plans import panels as P
from cohortlens.plans.views import PANEL_NUMERIC


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_feature_histograms_match_numpy(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = P.feature_histograms(spark, data_dir).toPandas()
    df = pd.read_parquet(f"{data_dir}/panels.parquet")
    for c in PANEL_NUMERIC:
        vals = df[c].dropna().to_numpy()
        vals = vals[~np.isnan(vals.astype("float64"))]
        if c == "age":
            vals = vals.astype("int64")
        counts, edges = np.histogram(vals, bins="auto")
        mine = got[got.feature == c].sort_values("bin")
        assert len(mine) == len(counts), c
        assert mine["n"].tolist() == counts.tolist(), c
        assert np.allclose(mine["lo"].to_numpy(), edges[:-1], rtol=0, atol=1e-9), c
        assert np.allclose(mine["hi"].to_numpy(), edges[1:], rtol=0, atol=1e-9), c


def test_histogram_edge_cases(spark):
    # Made-up values: a constant column, a column with one value, and a tie on an edge.
    rows = [(1, 5.0, 2.0, 0.0), (0, 5.0, None, 1.0), (1, 5.0, None, 0.5), (0, 5.0, None, 1.0)]
    df = spark.createDataFrame(rows, "y int, c double, one double, e double")
    view = Labelled(df, "y", ["c", "one", "e"])
    h = profile.feature_histograms(view).toPandas()
    const = h[h.feature == "c"]
    assert const[["lo", "hi", "n"]].values.tolist() == [[4.5, 5.5, 4]]
    assert h[h.feature == "one"][["lo", "hi", "n"]].values.tolist() == [[1.5, 2.5, 1]]
    counts, edges = np.histogram(np.array([0.0, 1.0, 0.5, 1.0]), bins="auto")
    assert h[h.feature == "e"].sort_values("bin")["n"].tolist() == counts.tolist()


def test_histograms_by_class_match_numpy(spark, sf_small):
    got = P.histograms_by_class(spark, sf_small).toPandas()
    df = pd.read_parquet(f"{sf_small}/panels.parquet")
    for c in PANEL_NUMERIC[:6]:
        for k in (0, 1):
            vals = df.loc[df.diagnosed_pa == k, c].dropna().to_numpy()
            vals = vals[~np.isnan(vals.astype("float64"))]
            if c == "age":
                vals = vals.astype("int64")
            counts, edges = np.histogram(vals, bins="auto")
            mine = got[(got.feature == c) & (got.diagnosed_pa == k)].sort_values("bin")
            assert mine["n"].tolist() == counts.tolist(), (c, k)
            assert np.allclose(mine["lo"].to_numpy(), edges[:-1], rtol=0, atol=1e-9), (c, k)


def test_binning_steps_are_not_repeated(spark, capsys):
    view = Labelled(spark.createDataFrame([(0, 1.0), (1, 2.0)], "y int, x double"), "y", ["x"])
    profile.feature_histograms(view).explain()
    # (last - first) is part of the first step and of each edge
    assert capsys.readouterr().out.count("(_last#") < 12
