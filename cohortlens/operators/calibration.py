"""Calibration of predicted probabilities: reliability bins, expected calibration
error, probability histograms, smoothing of reliability curves and Platt scaling.

Binning is a column expression, so every measure is one or two grouped
aggregates. Smoothers work on the reliability points (at most one per bin and
group), so their self-joins are bounded by bins squared per group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

N_BINS = 20


def edges_below(prob: Column, n_bins: int = N_BINS) -> Column:
    """How many of the inner edges k * (1.0 / n_bins), k = 1..n_bins-1, lie strictly below prob.

    The edges are built exactly as k * (1.0 / n_bins), which is not always the
    same double as k / n_bins, and probabilities can sit exactly on an edge.
    """
    step = 1.0 / n_bins
    total = F.lit(0)
    for k in range(1, n_bins):
        total = total + F.when(F.lit(k * step) < prob, 1).otherwise(0)
    return total


def reliability_bins(scores: DataFrame, by: list[str], label: str = "label", prob: str = "prob", n_bins: int = N_BINS) -> DataFrame:
    """Mean probability, observed positive rate and count per non-empty right-closed bin."""
    return (
        scores.withColumn("bin", edges_below(F.col(prob), n_bins).cast("int"))
        .groupBy(*by, "bin")
        .agg(
            F.avg(prob).alias("mean_prob"),
            F.avg(F.col(label).cast("double")).alias("frac_pos"),
            F.count(F.lit(1)).alias("n"),
        )
    )


def calibration_error(scores: DataFrame, by: list[str], label: str = "label", prob: str = "prob", n_bins: int = N_BINS) -> DataFrame:
    """ECE over right-closed bins: rows scored exactly 0 count in n but in no bin
    (``ece``), or in the first bin (``ece_include_zero``)."""
    p = F.col(prob)
    staged = scores.withColumn("_bin", edges_below(p, n_bins)).withColumn("_zero", p <= 0)
    per_bin = staged.groupBy(*by, "_bin").agg(
        F.count_if(~F.col("_zero")).alias("nb"),
        F.sum(F.when(~F.col("_zero"), F.col(label).cast("double"))).alias("yb"),
        F.sum(F.when(~F.col("_zero"), p)).alias("pb"),
        F.count(F.lit(1)).alias("nz"),
        F.sum(F.col(label).cast("double")).alias("yz"),
        F.sum(p).alias("pz"),
    )
    gap = F.when(F.col("nb") > 0, F.abs(F.col("yb") / F.col("nb") - F.col("pb") / F.col("nb")) * F.col("nb")).otherwise(0.0)
    gap_z = F.abs(F.col("yz") / F.col("nz") - F.col("pz") / F.col("nz")) * F.col("nz")
    return per_bin.groupBy(*by).agg(
        F.sum("nz").alias("n"),
        F.sum(gap).alias("_g"),
        F.sum(gap_z).alias("_gz"),
    ).select(*by, "n", (F.col("_g") / F.col("n")).alias("ece"), (F.col("_gz") / F.col("n")).alias("ece_include_zero"))


def probability_histogram(scores: DataFrame, by: list[str], prob: str = "prob", n_bins: int = N_BINS) -> DataFrame:
    """Counts in n_bins left-closed bins on [0, 1] (the last also holds 1), empty bins included."""
    width = F.lit(float(n_bins))
    inside = scores.where((F.col(prob) >= 0) & (F.col(prob) <= 1)).select(*by, F.col(prob).alias("_p"))
    guess = F.least(F.floor(F.col("_p") * n_bins), F.lit(n_bins - 1))
    # the product may round across an edge; the edges k / n_bins decide
    exact = F.when(F.col("_p") < guess / width, guess - 1).when((guess < n_bins - 1) & (F.col("_p") >= (guess + 1) / width), guess + 1)
    counts = inside.groupBy(*by, exact.otherwise(guess).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    groups = scores.select(*by).distinct()
    grid = groups.select(*by, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_bins - 1).cast("long"))).alias("bin"))
    grid = grid.select(
        *by,
        "bin",
        (F.col("bin") / width).alias("lo"),
        F.when(F.col("bin") == n_bins - 1, F.lit(1.0)).otherwise((F.col("bin") + 1) / width).alias("hi"),
    )
    return grid.join(counts, [*by, "bin"], "left").select(
        *by, F.col("bin").cast("int").alias("bin"), "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def lowess(points: DataFrame, by: list[str], x: str = "x", y: str = "y", key: str = "bin", frac: float = 0.25) -> DataFrame:
    """Local linear fit with tricube weights at each point over its k = max(1,
    floor(frac * m)) nearest points (itself included); no robustness passes.

    Works on reliability points: a group has at most one point per bin, so the
    self-join inside a group is bounded by the number of bins squared.
    """
    counts = points.groupBy(*by).agg(F.count(F.lit(1)).alias("_m"))
    a = points.select(*by, F.col(key).alias("_ka"), F.col(x).alias("_xa"))
    b = points.select(*by, F.col(key).alias("_kb"), F.col(x).alias("_xb"), F.col(y).alias("_yb"))
    pairs = a.join(b, by).join(counts, by).withColumn("_d", F.abs(F.col("_xb") - F.col("_xa")))
    k = F.greatest(F.lit(1), F.floor(F.col("_m") * F.lit(frac)))
    w_near = Window.partitionBy(*by, "_ka").orderBy("_d", "_kb")
    near = pairs.withColumn("_r", F.row_number().over(w_near)).where(F.col("_r") <= k)
    h = F.max("_d").over(Window.partitionBy(*by, "_ka"))
    near = near.withColumn("_h", h)
    u = F.col("_d") / F.col("_h")
    wt = F.when(F.col("_h") == 0, F.lit(1.0)).otherwise(F.pow(F.lit(1.0) - F.pow(u, 3), 3))
    sums = near.withColumn("_w", wt).groupBy(*by, "_ka", "_xa").agg(
        F.sum("_w").alias("sw"),
        F.sum(F.col("_w") * F.col("_xb")).alias("swx"),
        F.sum(F.col("_w") * F.col("_yb")).alias("swy"),
        F.sum(F.col("_w") * F.col("_xb") * F.col("_xb")).alias("swxx"),
        F.sum(F.col("_w") * F.col("_xb") * F.col("_yb")).alias("swxy"),
        (F.max("_xb") - F.min("_xb")).alias("spread"),
    )
    mx = F.col("swx") / F.col("sw")
    my = F.col("swy") / F.col("sw")
    sxx = F.col("swxx") / F.col("sw") - mx * mx
    sxy = F.col("swxy") / F.col("sw") - mx * my
    slope = sxy / sxx
    fitted = F.when((F.col("spread") == 0) | (sxx <= 0), my).otherwise(my + slope * (F.col("_xa") - mx))
    return sums.select(*by, F.col("_ka").alias(key), F.col("_xa").alias(x), fitted.alias("fitted"))


def moving_average(points: DataFrame, by: list[str], x: str = "x", y: str = "y", key: str = "bin", frac: float = 0.25) -> DataFrame:
    """Centred moving average over x order, width w = max(3, floor(frac m)) made
    odd, ends padded with the first and last y."""
    counts = points.groupBy(*by).agg(F.count(F.lit(1)).alias("_m"))
    order = Window.partitionBy(*by).orderBy(x, key)
    staged = points.join(counts, by).withColumn("_i", F.row_number().over(order) - 1)
    w0 = F.greatest(F.lit(3), F.floor(F.col("_m") * F.lit(frac)))
    staged = staged.withColumn("_w", F.when(w0 % 2 == 0, w0 + 1).otherwise(w0)).withColumn("_h", ((F.col("_w") - 1) / 2).cast("int"))
    # Each group has at most one point per bin, so pairing points with their window is small.
    a = staged.select(*by, key, x, "_i", "_h", "_w", "_m")
    b = staged.select(*by, F.col("_i").alias("_j"), F.col(y).alias("_y"))
    firsts = staged.where(F.col("_i") == 0).select(*by, F.col(y).alias("_first"))
    lasts = staged.where(F.col("_i") == F.col("_m") - 1).select(*by, F.col(y).alias("_last"))
    joined = a.join(b, by).where(F.abs(F.col("_j") - F.col("_i")) <= F.col("_h"))
    sums = joined.groupBy(*by, key, x, "_i", "_h", "_w", "_m").agg(F.sum("_y").alias("_s"))
    out = sums.join(firsts, by).join(lasts, by)
    pad_lo = F.greatest(F.lit(0), F.col("_h") - F.col("_i"))
    pad_hi = F.greatest(F.lit(0), F.col("_i") + F.col("_h") - (F.col("_m") - 1))
    smoothed = (F.col("_s") + pad_lo * F.col("_first") + pad_hi * F.col("_last")) / F.col("_w")
    return out.select(*by, key, x, smoothed.alias("smoothed"))


# --------------------------------------------------------------------- Platt scaling


def _softplus(z: Column) -> Column:
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def platt_scaling(
    scores: DataFrame,
    by: list[str],
    score: str = "prob",
    label: str = "label",
    max_iter: int = 100,
    tol: float = 1e-12,
) -> DataFrame:
    """Fit q = 1 / (1 + exp(a f + b)) per group with smoothed targets
    (N+ + 1)/(N+ + 2) and 1/(N- + 2), by Newton's method.

    Rows are first collapsed to (group, score, label) counts and cached. Each
    Newton step is one grouped aggregate of objective, gradient and Hessian at the
    current parameters, which are inlined as literal maps keyed by group (one
    entry per group), so no per-step join is needed. A step that raises the
    objective is halved instead of taken. The driver holds a few numbers per group.
    """
    from pyspark.sql import types as T

    spark = scores.sparkSession
    gkey = F.concat_ws("\u0001", *[F.col(c).cast("string") for c in by]) if by else F.lit("")
    totals = scores.groupBy(*by).agg(
        F.count_if(F.col(label) == 1).alias("_np"), F.count_if(F.col(label) == 0).alias("_nn")
    ).where((F.col("_np") > 0) & (F.col("_nn") > 0))
    compact = (
        scores.groupBy(*by, F.col(score).alias("_f"), F.col(label).alias("_y"))
        .agg(F.count(F.lit(1)).alias("_w"))
        .join(totals, by)
        .select(
            *by,
            gkey.alias("_k"),
            "_f",
            "_w",
            F.when(F.col("_y") == 1, (F.col("_np") + 1.0) / (F.col("_np") + 2.0))
            .otherwise(1.0 / (F.col("_nn") + 2.0))
            .alias("_t"),
        )
    )
    # Reused by every Newton step; small (one row per distinct score and class).
    compact = compact.cache()
    groups = {}
    for r in totals.select(*by, gkey.alias("_k"), "_np", "_nn").collect():
        groups[r["_k"]] = (tuple(r[c] for c in by), r["_np"], r["_nn"])
    params = {k: (0.0, math.log((nn + 1.0) / (np_ + 1.0))) for k, (_, np_, nn) in groups.items()}
    prev: dict[str, tuple[float, tuple[float, float]]] = {}
    active = set(params)

    for _ in range(max_iter):
        if not active:
            break
        keys = sorted(active)
        a_map = F.create_map(*[x for k in keys for x in (F.lit(k), F.lit(float(params[k][0])))])
        b_map = F.create_map(*[x for k in keys for x in (F.lit(k), F.lit(float(params[k][1])))])
        a, b = F.element_at(a_map, F.col("_k")), F.element_at(b_map, F.col("_k"))
        z = a * F.col("_f") + b
        q = F.lit(1.0) / (F.lit(1.0) + F.exp(z))
        resid = F.col("_t") - q
        curv = q * (F.lit(1.0) - q)
        w = F.col("_w")
        loss = w * (F.col("_t") * _softplus(z) + (F.lit(1.0) - F.col("_t")) * _softplus(-z))
        rows = (
            compact.where(F.col("_k").isin(keys))
            .groupBy("_k")
            .agg(
                F.sum(loss).alias("obj"),
                F.sum(w * resid * F.col("_f")).alias("ga"),
                F.sum(w * resid).alias("gb"),
                F.sum(w * curv * F.col("_f") * F.col("_f")).alias("haa"),
                F.sum(w * curv * F.col("_f")).alias("hab"),
                F.sum(w * curv).alias("hbb"),
            )
            .collect()
        )
        for r in rows:
            k = r["_k"]
            obj = r["obj"]
            if k in prev and obj > prev[k][0] * (1 + 1e-15):
                # The last step went uphill: go back halfway towards the previous point.
                old_obj, (pa, pb) = prev[k]
                ca, cb = params[k]
                params[k] = ((pa + ca) / 2.0, (pb + cb) / 2.0)
                if abs(ca - pa) + abs(cb - pb) < 1e-15:
                    params[k] = (pa, pb)
                    active.discard(k)
                continue
            if k in prev and abs(prev[k][0] - obj) <= tol * (1.0 + abs(obj)):
                active.discard(k)
                continue
            haa, hab, hbb = r["haa"] + 1e-12, r["hab"], r["hbb"] + 1e-12
            det = haa * hbb - hab * hab
            if det <= 0:
                active.discard(k)
                continue
            ga, gb = r["ga"], r["gb"]
            da = -(hbb * ga - hab * gb) / det
            db = -(haa * gb - hab * ga) / det
            prev[k] = (obj, params[k])
            params[k] = (params[k][0] + da, params[k][1] + db)
            if abs(da) + abs(db) < 1e-13 * (1.0 + abs(params[k][0]) + abs(params[k][1])):
                active.discard(k)
    compact.unpersist()
    key_fields = [scores.schema[c] for c in by]
    schema = T.StructType(
        key_fields + [T.StructField("a", T.DoubleType()), T.StructField("b", T.DoubleType()), T.StructField("n", T.LongType())]
    )
    out = [groups[k][0] + (float(params[k][0]), float(params[k][1]), int(groups[k][1] + groups[k][2])) for k in params]
    return spark.createDataFrame(out, schema)
