"""Hard negatives against a plain search over all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import hard_negatives as mining


@pytest.mark.parametrize("peak, width", [(1, 1), (150, 64), (100_000, 7), (1 << 26, 200), (9, 0)])
def test_products_are_exact(peak, width):
    r = np.random.default_rng(1)
    a, b = r.integers(-peak, peak + 1, (20, width)), r.integers(-peak, peak + 1, (30, width))
    a[0], b[0], b[1] = peak, peak, -peak
    assert (mining.inner_products(a, b) == a @ b.T).all()


def rows():
    """Made-up vectors around one direction per label; ties, nulls, infinite parts, a short vector and repeated ids."""
    r = np.random.default_rng(2)
    centres = r.normal(size=(3, 8))
    found = [(i, (centres[i % 3] + r.normal(size=8) * 0.8).round(1).tolist(), i % 3) for i in range(300)]
    found += [(300 + i, found[i][1], i % 3) for i in range(10)]
    found += [(400, None, 1), (401, [1.0] * 8, None), (402, [1.0, None] * 4, 1), (403, [math.inf] * 8, 1), (404, [math.nan] * 8, 0), (405, [2.0], 2), (406, [], 0)]
    return found + [(407, [1e9] * 8, 0), (10, found[10][1], 1), (11, found[11][1], 2)]


def plain(every, anchors, scale=256):
    usable = {}
    for i, v, label in sorted((r for r in every if r[1] is not None and r[2] is not None and all(x is not None and abs(x) < 1e5 for x in r[1])), key=lambda r: (r[0], r[2])):
        usable.setdefault(i, ([math.floor(scale * x) for x in v] + [0] * (8 - len(v)), label))
    out = []
    for a in filter(anchors, usable):
        score = {i: sum(x * y for x, y in zip(v, usable[a][0])) for i, (v, _) in usable.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if usable[i][1] == usable[a][1] and i != a][:5]:
            fits = [i for i in order if usable[i][1] != usable[a][1] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(a, p, k, i, score[p], score[i]) for k, i in enumerate(fits[:3], 1)]
    return sorted(out)


def test_mined_rows(spark, monkeypatch):
    monkeypatch.setattr(mining, "ROWS_PER_BLOCK", 50)
    monkeypatch.setattr(mining, "ANCHORS_PER_BLOCK", 7)
    # the last columns have names that the job uses inside
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows()], "vec_id long, embedding array<float>, label int, block string, score int").repartition(3)
    found = mining.hard_negatives(vectors, F.col("vec_id") % 5 == 0)
    as_float = [(i, v and [x if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows()]
    assert sorted(map(tuple, found.collect())) == plain(as_float, lambda i: i % 5 == 0)
    assert mining.hard_negatives(vectors, F.lit(False)).collect() == []
    assert mining.hard_negatives(vectors.limit(0), F.lit(True)).collect() == []
