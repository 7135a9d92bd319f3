"""PCA of the panel features against a direct numpy computation."""

import numpy as np
import pandas as pd
import pytest

from cohortlens.plans import panels as P
from cohortlens.plans.views import PANEL_NUMERIC


def _numpy_pca(data_dir):
    df = pd.read_parquet(f"{data_dir}/panels.parquet")
    df = df.drop_duplicates(["panel_id", "ingested_at"])
    x = df[PANEL_NUMERIC].astype("float64")
    x = x.fillna(x.median())
    sd = x.std(ddof=0).replace(0, np.nan)
    z = ((x - x.mean()) / sd).fillna(0.0)
    cov = np.cov(z.to_numpy(), rowvar=False, ddof=0)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    top = vecs[:, :2]
    for j in range(2):
        if top[np.argmax(np.abs(top[:, j])), j] < 0:
            top[:, j] *= -1
    proj = z.to_numpy() @ top
    stamp = pd.to_datetime(df["ingested_at"], utc=True).dt.tz_localize(None)
    out = pd.DataFrame({"panel_id": df["panel_id"].to_numpy(), "stamp": stamp.to_numpy(), "pc1": proj[:, 0], "pc2": proj[:, 1]})
    return out, vals[:2] / vals.sum()


def test_pca_matches_numpy(spark, sf_small):
    expected, ratios = _numpy_pca(sf_small)
    got = P.pca_projection(spark, sf_small).toPandas()
    got["stamp"] = pd.to_datetime(got["ingested_at"])
    merged = got.merge(expected, on=["panel_id", "stamp"], suffixes=("", "_np"))
    assert len(merged) == len(expected) == len(got)
    assert np.allclose(merged["pc1"], merged["pc1_np"], atol=1e-8)
    assert np.allclose(merged["pc2"], merged["pc2_np"], atol=1e-8)
    var = P.pca_variance(spark, sf_small).orderBy("component").toPandas()
    assert np.allclose(var["ratio"].to_numpy(), ratios, atol=1e-10)
    assert abs(got["pc1"].mean()) < 1e-9 and abs(np.corrcoef(got["pc1"], got["pc2"])[0, 1]) < 1e-8
