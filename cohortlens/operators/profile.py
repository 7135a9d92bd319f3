"""Profiling aggregates of a labelled table.

Per-class statistics come from one aggregate with grouping sets
((by..., label), (by...)): the partial aggregation combines rows map-side, so
only a handful of rows per task crosses the shuffle however large the table is.
Results are reshaped on tables with one row per feature and group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.numeric import pct
from cohortlens.operators.quantiles import approx_quantiles, column_quantiles
from cohortlens.operators.roles import Labelled, require_label

ALL = "all"


# --------------------------------------------------------------------------- balance


def dataset_shape(view: Labelled) -> DataFrame:
    """Rows and feature counts of a labelled table."""
    return view.df.agg(F.count(F.lit(1)).alias("n_samples")).select(
        "n_samples",
        F.lit(len(view.features)).cast("bigint").alias("n_features"),
        F.lit(len(view.numeric)).cast("bigint").alias("n_numeric"),
        F.lit(len(view.other)).cast("bigint").alias("n_other"),
    )


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value (null included) and the table's row count, in one pass."""
    require_label(df, label)
    return (
        df.groupBy(label)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("total", F.sum("n").over(Window.partitionBy()))
    )


def class_distribution(df: DataFrame, label: str, include_null: bool = False) -> DataFrame:
    """Count per class and its percent of all rows (null-label rows in the
    denominator), rounded half-even to 2 places."""
    counts = class_counts(df, label)
    if not include_null:
        counts = counts.where(F.col(label).isNotNull())
    return counts.select(label, "n", pct(F.col("n"), F.col("total")).alias("pct"))


def imbalance_ratio(df: DataFrame, label: str) -> DataFrame:
    """Smallest over largest class count: as a 4-place ratio (1.0 with one class)
    and as an unrounded percent (0 with one class). Null without labels."""
    counts = class_counts(df, label).where(F.col(label).isNotNull())
    agg = counts.agg(
        F.count(F.lit(1)).cast("int").alias("n_classes"),
        F.min("n").alias("lo"),
        F.max("n").alias("hi"),
    )
    ratio = F.try_divide(F.col("lo").cast("double"), F.col("hi"))
    return agg.select(
        "n_classes",
        F.when(F.col("n_classes") == 0, None)
        .when(F.col("n_classes") == 1, 1.0)
        .otherwise(F.bround(ratio, 4))
        .alias("ratio"),
        F.when(F.col("n_classes") == 0, None)
        .when(F.col("n_classes") == 1, 0.0)
        .otherwise(ratio * 100.0)
        .alias("ratio_pct"),
    )


def binary_entropy(q: Column) -> Column:
    """-(q log2 q + (1-q) log2(1-q)) with q clipped to [1e-12, 1 - 1e-12]."""
    c = F.least(F.greatest(q, F.lit(1e-12)), F.lit(1.0 - 1e-12))
    return -(c * F.log2(c) + (F.lit(1.0) - c) * F.log2(F.lit(1.0) - c))


def target_entropy(df: DataFrame, label: str) -> DataFrame:
    """Shannon entropy of the label in bits (4 places; 0 for one class) and the
    clipped binary form used to decide rebalancing."""
    counts = class_counts(df, label).where(F.col(label).isNotNull())
    shares = counts.withColumn("p", F.col("n") / F.sum("n").over(Window.partitionBy()))
    return shares.agg(
        F.sum(-F.col("p") * F.log2("p")).alias("h"),
        F.sum(F.when(F.col(label) == 1, F.col("p")).otherwise(0.0)).alias("q"),
        F.count(F.lit(1)).alias("k"),
    ).select(
        F.when(F.col("k") == 0, None).otherwise(F.bround(F.abs(F.col("h")), 4)).alias("entropy_bits"),
        F.when(F.col("k") == 0, None).otherwise(binary_entropy(F.col("q"))).alias("binary_entropy_bits"),
    )


# ------------------------------------------------------------------ missing and zeros


def _missing(c: str, dt: T.DataType) -> Column:
    col = F.col(c)
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def missingness(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Percent missing (null, or NaN in floating columns) per column, 2 places."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(_missing(f.name, f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)
    ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            pct(F.col(f"m{i}"), F.col("_rows")).alias("missing_pct"),
        )
        for i, f in enumerate(fields)
    ]
    return wide.select(F.inline(F.array(*structs)))


def sparsity(view: Labelled) -> DataFrame:
    """Percent of all rows equal to exactly 0, per numeric feature."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c) == 0).alias(f"z{i}") for i, c in enumerate(view.numeric)
    ]
    wide = view.df.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("feature"), pct(F.col(f"z{i}"), F.col("_rows")).alias("zero_pct"))
        for i, c in enumerate(view.numeric)
    ]
    return wide.select(F.inline(F.array(*structs)))


# ------------------------------------------------------------------------ moments


def class_moments(
    df: DataFrame,
    label: str,
    features: list[str],
    by: list[str] | None = None,
    with_total: bool = True,
) -> DataFrame:
    """Long table of per-group moments, one row per (by..., grp, feature).

    ``grp`` is the label value as text ('0', '1', ...), 'null' for rows without a
    label and 'all' for every row of the ``by`` group. Columns: rows (all rows of
    the group), n (non-null values), mean, var (sample), zeros.
    """
    by = list(by or [])
    # A row per feature: one aggregate over all features at once is too large a method for the JVM to compile.
    values = [F.struct(F.lit(i).alias("ordinal"), F.col(c).cast("double").alias("_x")) for i, c in enumerate(features)]
    long = df.select(*by, label, F.inline(F.array(*values)))
    x = F.col("_x")
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.var_samp(x).alias("var"),
        F.count_if(x == 0).alias("zeros"),
    ]
    grp = F.when(F.col(label).isNull(), F.lit("null")).otherwise(F.col(label).cast("string"))
    if with_total:
        sets = [[*by, "ordinal", label], [*by, "ordinal"]]
        found = long.groupingSets(sets, *by, "ordinal", label).agg(*aggs, F.grouping(label).alias("_g"))
        grp = F.when(F.col("_g") == 1, F.lit(ALL)).otherwise(grp)
    else:
        found = long.groupBy(*by, "ordinal", label).agg(*aggs)
    name = F.array(*[F.lit(c) for c in features])[F.col("ordinal")]
    return found.select(*by, grp.alias("grp"), "rows", "ordinal", name.alias("feature"), "n", "mean", "var", "zeros")


def _pick(metric: str, grp: str) -> Column:
    return F.first(F.when(F.col("grp") == grp, F.col(metric)), ignorenulls=True)


def describe_numeric(view: Labelled, moments: DataFrame | None = None) -> DataFrame:
    """Missing %, mean and sample sd of each numeric feature: overall, class 0, class 1.

    ``moments`` are the view's class_moments, where they have been taken already."""
    m = class_moments(view.df, view.label, view.numeric) if moments is None else moments
    sd = F.sqrt("var")
    m = m.withColumn("sd", sd)
    out = m.groupBy("ordinal", "feature").agg(
        _pick("rows", ALL).alias("_rows"),
        _pick("n", ALL).alias("_n"),
        _pick("mean", ALL).alias("overall_mean"),
        _pick("sd", ALL).alias("overall_sd"),
        _pick("mean", "0").alias("class0_mean"),
        _pick("sd", "0").alias("class0_sd"),
        _pick("mean", "1").alias("class1_mean"),
        _pick("sd", "1").alias("class1_sd"),
    )
    return out.select(
        "ordinal",
        "feature",
        F.lit("numeric").alias("type"),
        pct(F.col("_rows") - F.col("_n"), F.col("_rows")).alias("missing_pct"),
        "overall_mean",
        "overall_sd",
        "class0_mean",
        "class0_sd",
        "class1_mean",
        "class1_sd",
    ).orderBy("ordinal")


def describe_binary(view: Labelled, binary: list[str]) -> DataFrame:
    """Missing % and percent of ones among non-null values: overall and per class."""
    from cohortlens.operators.roles import numeric_reading

    spark = view.df.sparkSession
    schema = (
        "ordinal int, feature string, type string, missing_pct double, "
        "overall_pct1 double, class0_pct1 double, class1_pct1 double"
    )
    if not binary:
        return spark.createDataFrame([], schema)
    numeric = view.df.select(
        view.label, *[numeric_reading(c, view.df.schema[c].dataType).alias(c) for c in binary]
    )
    m = class_moments(numeric, view.label, binary)
    out = m.groupBy("ordinal", "feature").agg(
        _pick("rows", ALL).alias("_rows"),
        _pick("n", ALL).alias("_n"),
        (_pick("mean", ALL) * 100.0).alias("overall_pct1"),
        (_pick("mean", "0") * 100.0).alias("class0_pct1"),
        (_pick("mean", "1") * 100.0).alias("class1_pct1"),
    )
    return out.select(
        "ordinal",
        "feature",
        F.lit("binary").alias("type"),
        pct(F.col("_rows") - F.col("_n"), F.col("_rows")).alias("missing_pct"),
        "overall_pct1",
        "class0_pct1",
        "class1_pct1",
    ).orderBy("ordinal")


def category_counts(view: Labelled, columns: list[str]) -> DataFrame:
    """Long counts per (feature, category, label); categories are exact text values
    (booleans as 'true'/'false'). Partial aggregation keeps hot values cheap."""
    structs = [
        F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("feature"), F.col(c).cast("string").alias("category"))
        for i, c in enumerate(columns)
    ]
    long = view.df.select(view.label, F.inline(F.array(*structs)))
    return long.groupBy("ordinal", "feature", "category", view.label).agg(F.count(F.lit(1)).alias("n"))


def describe_categorical(view: Labelled, categorical: list[str]) -> DataFrame:
    """Most frequent value (ties to the smallest by code point) and its percent of
    all rows; '' and 0 when a column has no values."""
    spark = view.df.sparkSession
    schema = "ordinal int, feature string, type string, missing_pct double, top_category string, top_pct double"
    if not categorical:
        return spark.createDataFrame([], schema)
    counts = category_counts(view, categorical)
    per_value = counts.groupBy("ordinal", "feature", "category").agg(F.sum("n").alias("n"))
    rows_total = view.df.agg(F.count(F.lit(1)).alias("_rows"))
    per_feature = per_value.groupBy("ordinal", "feature").agg(
        F.sum(F.when(F.col("category").isNull(), F.col("n")).otherwise(0)).alias("_nulls"),
        F.min_by(
            F.col("category"),
            F.when(F.col("category").isNotNull(), F.struct(-F.col("n"), F.col("category"))),
        ).alias("_top"),
        F.max(F.when(F.col("category").isNotNull(), F.col("n"))).alias("_top_n"),
    )
    features = spark.createDataFrame(list(enumerate(categorical)), "ordinal int, feature string")
    out = features.join(per_feature, ["ordinal", "feature"], "left").crossJoin(rows_total)
    return out.select(
        "ordinal",
        "feature",
        F.lit("categorical").alias("type"),
        pct(F.coalesce(F.col("_nulls"), F.col("_rows")), F.col("_rows")).alias("missing_pct"),
        F.coalesce(F.col("_top"), F.lit("")).alias("top_category"),
        F.coalesce(pct(F.col("_top_n"), F.col("_rows")), F.lit(0.0)).alias("top_pct"),
    ).orderBy("ordinal")


TABLE_ONE_COLUMNS = [
    "ordinal", "feature", "type", "missing_pct", "overall_mean", "overall_sd", "class0_mean",
    "class0_sd", "class1_mean", "class1_sd", "overall_pct1", "class0_pct1", "class1_pct1",
    "top_category", "top_pct",
]


def table_one(numeric: DataFrame, binary: DataFrame, categorical: DataFrame) -> DataFrame:
    """Numeric rows, then binary rows, then categorical rows, numbered from 1."""
    parts = [
        numeric.withColumn("_part", F.lit(0)),
        binary.withColumn("_part", F.lit(1)),
        categorical.withColumn("_part", F.lit(2)),
    ]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(
        parts[2], allowMissingColumns=True
    )
    w = Window.orderBy("_part", "ordinal")
    # One row per feature: a single small task numbers them.
    ranked = stacked.withColumn("ordinal", F.row_number().over(w).cast("int"))
    casts = {c: "double" for c in TABLE_ONE_COLUMNS if c not in ("ordinal", "feature", "type", "top_category")}
    return ranked.select(
        *[
            (F.col(c).cast(casts[c]) if c in casts else F.col(c)).alias(c)
            if c in ranked.columns
            else F.lit(None).cast(casts.get(c, "string")).alias(c)
            for c in TABLE_ONE_COLUMNS
        ]
    ).orderBy("ordinal")


# ----------------------------------------------------------------------- correlation


def _gram_partials(n_features: int, shifts: list[float]):
    """mapInArrow function: per partition, pairwise-complete sums of the shifted values.

    For columns a, b over rows where both are present: N (count), S (sum of a),
    Q (sum of a squared) and P (sum of a * b). Self-contained so it ships to
    executors by value.
    """

    def partials(batches):
        import numpy as np
        import pyarrow as pa

        p = n_features
        shift = np.asarray(shifts, dtype="float64")
        n = np.zeros((p, p))
        s = np.zeros((p, p))
        q = np.zeros((p, p))
        pr = np.zeros((p, p))
        for rb in batches:
            if rb.num_rows == 0:
                continue
            x = np.column_stack(
                [rb.column(i).cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False) for i in range(p)]
            )
            present = ~np.isnan(x)
            z = np.where(present, x - shift, 0.0)
            m = present.astype("float64")
            n += m.T @ m
            s += z.T @ m
            q += (z * z).T @ m
            pr += z.T @ z
        yield pa.RecordBatch.from_pydict(
            {
                "n": [n.ravel().tolist()],
                "s": [s.ravel().tolist()],
                "q": [q.ravel().tolist()],
                "pr": [pr.ravel().tolist()],
            }
        )

    return partials


def correlation_matrix(view: Labelled) -> DataFrame:
    """Pearson r of every ordered pair of numeric features on pairwise-complete rows.

    Each partition multiplies its Arrow batches into four p x p Gram matrices
    (counts, sums, sums of squares, cross products) of values shifted by the
    column minimum, which keeps the sums well conditioned and makes a constant
    column exactly zero. Only p * p numbers per partition cross the shuffle.
    r is null with fewer than 2 rows or a constant side; the diagonal is 1 where defined.
    """
    cols = view.numeric
    p = len(cols)
    data = view.df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    mins = data.agg(*[F.min(c).alias(c) for c in cols]).first()
    shifts = [0.0 if mins[c] is None else float(mins[c]) for c in cols]
    parts = data.mapInArrow(
        _gram_partials(p, shifts), "n array<double>, s array<double>, q array<double>, pr array<double>"
    )
    cells = parts.select(F.posexplode(F.arrays_zip("n", "s", "q", "pr")).alias("pos", "c")).groupBy("pos").agg(
        F.sum("c.n").alias("n"), F.sum("c.s").alias("s"), F.sum("c.q").alias("q"), F.sum("c.pr").alias("pr")
    )
    names = F.array(*[F.lit(c) for c in cols])
    a = (F.col("pos") / p).cast("int")
    b = F.col("pos") % p
    tagged = cells.select(a.alias("a"), b.alias("b"), "n", "s", "q", "pr")
    mirror = tagged.select(
        F.col("b").alias("a"), F.col("a").alias("b"), F.col("s").alias("s_other"), F.col("q").alias("q_other")
    )
    joined = tagged.join(mirror, ["a", "b"])
    n = F.col("n")
    mean_a = F.col("s") / n
    mean_b = F.col("s_other") / n
    var_a = F.col("q") / n - mean_a * mean_a
    var_b = F.col("q_other") / n - mean_b * mean_b
    cov = F.col("pr") / n - mean_a * mean_b
    # Spreads this small relative to the level are rounding noise of a constant column.
    flat_a = var_a <= F.lit(1e-12) * mean_a * mean_a
    flat_b = var_b <= F.lit(1e-12) * mean_b * mean_b
    defined = (n >= 2) & ~flat_a & ~flat_b
    r = F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(var_a * var_b)))
    )
    return joined.select(
        F.element_at(names, F.col("a") + 1).alias("feature_a"),
        F.element_at(names, F.col("b") + 1).alias("feature_b"),
        F.when(defined, r).alias("r"),
        n.cast("bigint").alias("n_pairs"),
        "a",
        "b",
    ).orderBy("a", "b").drop("a", "b")


# ---------------------------------------------------------------------- quantiles


def numeric_long(view: Labelled, features: list[str] | None = None, with_total: bool = True) -> DataFrame:
    """(feature, grp, value) for non-null values; grp is the class as text and, when
    ``with_total``, also 'all' for every row (null-label rows included)."""
    features = features or view.numeric
    structs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features]
    long = view.df.select(view.label, F.inline(F.array(*structs))).where(F.col("value").isNotNull())
    groups = [F.col(view.label).cast("string")]
    if with_total:
        groups.append(F.lit(ALL))
    return long.select(
        "feature", F.explode(F.array(*groups)).alias("grp"), "value"
    ).where(F.col("grp").isNotNull())


def feature_medians(view: Labelled, exact: bool = True, accuracy: int | None = None) -> DataFrame:
    """Median of each numeric feature over all rows and within class 0 and 1."""
    spark = view.df.sparkSession
    if exact:
        found = column_quantiles(view.df, view.numeric, [0.5], view.label)
        rows = [(c, *[found[c, k][3] if (c, k) in found else None for k in (None, 0, 1)]) for c in view.numeric]
        return spark.createDataFrame(rows, "feature string, median_all double, median_class0 double, median_class1 double")
    q = approx_quantiles(numeric_long(view), ["feature", "grp"], "value", [0.5], **({"accuracy": accuracy} if accuracy else {}))
    features = spark.createDataFrame(list(enumerate(view.numeric)), "ordinal int, feature string")
    wide = q.groupBy("feature").agg(
        F.first(F.when(F.col("grp") == ALL, F.col("q0")), ignorenulls=True).alias("median_all"),
        F.first(F.when(F.col("grp") == "0", F.col("q0")), ignorenulls=True).alias("median_class0"),
        F.first(F.when(F.col("grp") == "1", F.col("q0")), ignorenulls=True).alias("median_class1"),
    )
    return (
        features.join(wide, "feature", "left")
        .orderBy("ordinal")
        .select("feature", "median_all", "median_class0", "median_class1")
    )


# ---------------------------------------------------------------------- histograms


def auto_bin_count(n: int, lo: float, hi: float, q25: float, q75: float, integer: bool) -> tuple[int, float, float]:
    """Equal-width bin count and outer edges under the 'auto' rule.

    Width is min(range / (log2 n + 1), max(2 IQR n^(-1/3), range / (2 sqrt n))),
    at least 1 for integer data; a constant column gets one bin of +/- 0.5.
    """
    first, last = float(lo), float(hi)
    if first == last:
        return 1, first - 0.5, last + 0.5
    ptp = hi - lo
    fd = 2.0 * (q75 - q25) * n ** (-1.0 / 3.0)
    sturges = ptp / (math.log2(n) + 1.0)
    sqrt_w = ptp / math.sqrt(n)
    width = min(max(fd, sqrt_w / 2), sturges)
    if width:
        if integer and width < 1:
            width = 1
        bins = int(math.ceil((last - first) / width))
    else:
        bins = 1
    return bins, first, last


def _bin_index(x: Column, first: Column, last: Column, nbins: Column) -> Column:
    """Left-closed equal-width bin of x (last bin closed), with the edge checks that
    keep values within an ulp of an edge on the correct side. Prefer
    ``with_bin_index``, which evaluates each step once."""
    step = (last - first) / nbins

    def edge(i: Column) -> Column:
        return F.when(i == nbins, last).otherwise(i * step + first)

    idx = (((x - first) / (last - first)) * nbins).cast("long")
    idx = F.when(idx == nbins, idx - 1).otherwise(idx)
    idx = F.when(x < edge(idx), idx - 1).otherwise(idx)
    idx = F.when((x >= edge(idx + 1)) & (idx != nbins - 1), idx + 1).otherwise(idx)
    return idx


def with_bin_index(df: DataFrame, x: str, first: str, last: str, nbins: str, out: str = "bin") -> DataFrame:
    """Add ``out``: the bin of ``x`` as in ``_bin_index``, one projection per step so
    no step's expression is repeated inside the next."""
    xv, lo, hi, nb = F.col(x), F.col(first), F.col(last), F.col(nbins)
    step = (hi - lo) / nb

    def edge(i: Column) -> Column:
        return F.when(i == nb, hi).otherwise(i * step + lo)

    staged = df.withColumn("_i0", (((xv - lo) / (hi - lo)) * nb).cast("long"))
    staged = staged.withColumn("_i1", F.when(F.col("_i0") == nb, F.col("_i0") - 1).otherwise(F.col("_i0")))
    staged = staged.withColumn("_e1", edge(F.col("_i1")))
    staged = staged.withColumn("_i2", F.when(xv < F.col("_e1"), F.col("_i1") - 1).otherwise(F.col("_i1")))
    staged = staged.withColumn("_e2", edge(F.col("_i2") + 1))
    staged = staged.withColumn(
        out, F.when((xv >= F.col("_e2")) & (F.col("_i2") != nb - 1), F.col("_i2") + 1).otherwise(F.col("_i2"))
    )
    return staged.drop("_i0", "_i1", "_e1", "_i2", "_e2")


def histograms(long: DataFrame, keys: list[str], integer_features: set[str], quartiles: dict[tuple, tuple]) -> DataFrame:
    """Histogram per key group of ``long`` (keys..., with the feature first, value).

    ``quartiles`` has n, min, max and the exact quartiles of each group; the driver turns these
    five numbers into a bin count; one pass bins the values and counts them. Empty bins
    are generated from ``sequence`` so every bin appears.
    """
    spark = long.sparkSession
    rows = [(*k, *auto_bin_count(*found, k[0] in integer_features)) for k, found in quartiles.items()]
    key_fields = [long.schema[k] for k in keys]
    params = spark.createDataFrame(
        rows,
        T.StructType(
            key_fields
            + [
                T.StructField("_nbins", T.LongType()),
                T.StructField("_first", T.DoubleType()),
                T.StructField("_last", T.DoubleType()),
            ]
        ),
    )
    binned = (
        with_bin_index(long.join(F.broadcast(params), keys), "value", "_first", "_last", "_nbins")
        .groupBy(*keys, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    empty = params.select(*keys, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_nbins") - 1)).alias("bin"), F.lit(0).cast("long").alias("n"))
    # Not a join on the bin: its test for nulls would move before the steps above and repeat them many times a row.
    counts = binned.unionByName(empty).groupBy(*keys, "bin").agg(F.sum("n").alias("n"))
    step = (F.col("_last") - F.col("_first")) / F.col("_nbins")
    return counts.join(F.broadcast(params), keys).select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        (F.col("bin") * step + F.col("_first")).alias("lo"),
        F.when(F.col("bin") + 1 == F.col("_nbins"), F.col("_last"))
        .otherwise((F.col("bin") + 1) * step + F.col("_first"))
        .alias("hi"),
        "n",
    )


def feature_histograms(view: Labelled) -> DataFrame:
    """Automatic-width histogram of every numeric feature."""
    long = view.df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in view.numeric]))
    ).where(F.col("value").isNotNull())
    ints = {c for c in view.numeric if isinstance(view.df.schema[c].dataType, T.IntegralType)}
    # Rows come back unordered: sorting would add a sampling job and a shuffle.
    quartiles = {(c,): found for (c, _), found in column_quantiles(view.df, view.numeric, [0.25, 0.75]).items()}
    return histograms(long, ["feature"], ints, quartiles)


def histograms_by_class(view: Labelled, features: list[str]) -> DataFrame:
    """Per-class histograms, each class with its own automatic edges; null labels left out."""
    structs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features]
    long = (
        view.df.select(F.col(view.label).alias("diagnosed_class"), F.inline(F.array(*structs)))
        .where(F.col("value").isNotNull() & F.col("diagnosed_class").isNotNull())
    )
    ints = {c for c in features if isinstance(view.df.schema[c].dataType, T.IntegralType)}
    found = column_quantiles(view.df, features, [0.25, 0.75], view.label)
    h = histograms(long, ["feature", "diagnosed_class"], ints, {k: v for k, v in found.items() if k[1] is not None})
    spark = view.df.sparkSession
    ordinals = spark.createDataFrame([(c, i) for i, c in enumerate(features)], "feature string, _o int")
    return (
        h.join(F.broadcast(ordinals), "feature")
        .orderBy("_o", "diagnosed_class", "bin")
        .select("feature", F.col("diagnosed_class").alias(view.label), "bin", "lo", "hi", "n")
    )


# -------------------------------------------------------------------- profile record


def profile_summary(view: Labelled, categorical: list[str] | None = None) -> DataFrame:
    """Shape, roles, class balance, entropy, missingness and sparsity as one record."""
    df, label = view.df, view.label
    cats = view.other if categorical is None else categorical
    fields = {f.name: f.dataType for f in df.schema.fields}
    miss_cols = view.features + [label]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(_missing(c, fields[c])).alias(f"m{i}") for i, c in enumerate(miss_cols)]
    aggs += [F.count_if(F.col(c) == 0).alias(f"z{i}") for i, c in enumerate(view.numeric)]
    wide = df.agg(*aggs)
    counts = (
        df.where(F.col(label).isNotNull())
        .groupBy(label)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(label).cast("string"), F.col("n"))))).alias(
                "class_counts"
            ),
            F.min("n").alias("_lo"),
            F.max("n").alias("_hi"),
            F.sum("n").alias("_labelled"),
            F.count(F.lit(1)).alias("_k"),
            F.collect_list(F.struct(F.col(label).cast("string").alias("k"), F.col("n").alias("n"))).alias("_entries"),
        )
    )
    joined = wide.crossJoin(counts)
    entries = F.col("_entries")
    entropy = F.aggregate(
        entries,
        F.lit(0.0),
        lambda acc, e: acc - (e["n"] / F.col("_labelled")) * F.log2(e["n"] / F.col("_labelled")),
    )
    class_pct = F.map_from_entries(
        F.array_sort(
            F.transform(entries, lambda e: F.struct(e["k"], pct(e["n"], F.col("_rows"))))
        )
    )
    missing_pct = F.map_from_arrays(
        F.array(*[F.lit(c) for c in miss_cols]),
        F.array(*[pct(F.col(f"m{i}"), F.col("_rows")) for i in range(len(miss_cols))]),
    )
    sparsity_pct = F.map_from_arrays(
        F.array(*[F.lit(c) for c in view.numeric]),
        F.array(*[pct(F.col(f"z{i}"), F.col("_rows")) for i in range(len(view.numeric))]),
    )
    return joined.select(
        F.col("_rows").alias("n_samples"),
        F.lit(len(view.features)).cast("bigint").alias("n_features"),
        F.array(*[F.lit(c) for c in view.numeric]).alias("numeric_features"),
        F.array(*[F.lit(c) for c in cats]).cast("array<string>").alias("categorical_features"),
        "class_counts",
        class_pct.alias("class_pct"),
        F.when(F.col("_k") == 1, 1.0).otherwise(F.bround(F.try_divide(F.col("_lo").cast("double"), F.col("_hi")), 4)).alias(
            "imbalance_ratio"
        ),
        F.bround(F.abs(entropy), 4).alias("target_entropy_bits"),
        missing_pct.alias("missing_pct"),
        sparsity_pct.alias("sparsity_pct_numeric"),
    )
