"""Class-difference tests: Welch's t for numeric features, Pearson chi-square for
the rest.

The data-sized work is the one moments aggregate (or one category count) per
table; t, degrees of freedom and chi-square are column expressions on the
per-feature result, and only the tail probability runs in Python, on one row per
tested feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.distributions import chi2_p, student_t_p
from cohortlens.operators.profile import category_counts, class_moments
from cohortlens.operators.roles import Labelled


def welch_from_moments(m: DataFrame, keys: list[str]) -> DataFrame:
    """Welch's t of class 0 minus class 1 from a class_moments table."""
    c = m.where(F.col("grp").isin("0", "1"))
    per = c.groupBy(*keys).agg(
        F.first(F.when(F.col("grp") == "0", F.col("n")), ignorenulls=True).alias("n0"),
        F.first(F.when(F.col("grp") == "1", F.col("n")), ignorenulls=True).alias("n1"),
        F.first(F.when(F.col("grp") == "0", F.col("mean")), ignorenulls=True).alias("m0"),
        F.first(F.when(F.col("grp") == "1", F.col("mean")), ignorenulls=True).alias("m1"),
        F.first(F.when(F.col("grp") == "0", F.col("var")), ignorenulls=True).alias("var0"),
        F.first(F.when(F.col("grp") == "1", F.col("var")), ignorenulls=True).alias("var1"),
    )
    per = per.where((F.col("n0") >= 2) & (F.col("n1") >= 2))
    v0 = F.col("var0") / F.col("n0")
    v1 = F.col("var1") / F.col("n1")
    s = v0 + v1
    t = F.when(s > 0, (F.col("m0") - F.col("m1")) / F.sqrt(s))
    dof = F.when(
        s > 0,
        F.try_divide(s * s, v0 * v0 / (F.col("n0") - 1) + v1 * v1 / (F.col("n1") - 1)),
    )
    staged = per.select(*keys, "n0", "n1", t.alias("t"), dof.alias("dof"))
    p, log10_p = student_t_p(F.col("t"), F.col("dof"))
    return staged.select(*keys, "n0", "n1", "t", "dof", p.alias("p"), log10_p.alias("log10_p"))


def welch_tests(view: Labelled, moments: DataFrame | None = None) -> DataFrame:
    """Welch two-sample t-test of class 0 against class 1 per numeric feature,
    for features where both classes have at least 2 values. ``moments`` are the view's
    class_moments, where they have been taken already."""
    m = class_moments(view.df, view.label, view.numeric, with_total=False) if moments is None else moments
    return (
        welch_from_moments(m, ["ordinal", "feature"])
        .orderBy("ordinal")
        .select("feature", "n0", "n1", "t", "dof", "p", "log10_p")
    )


def site_welch_tests(view: Labelled, site: str) -> DataFrame:
    """Welch tests run separately within each value of ``site``.

    One grouped aggregate over (site, label) computes every site's moments; a
    large site only means more rows folded map-side into the same few buffers.
    """
    m = class_moments(view.df, view.label, view.numeric, by=[site], with_total=False)
    return (
        welch_from_moments(m, [site, "ordinal", "feature"])
        .orderBy(site, "ordinal")
        .select(site, "feature", "n0", "n1", "t", "p", "log10_p")
    )


def contingency_tables(view: Labelled, columns: list[str] | None = None) -> DataFrame:
    """Category x class counts per non-numeric feature; null values and null labels dropped."""
    columns = view.other if columns is None else columns
    counts = category_counts(view, columns).where(
        F.col("category").isNotNull() & F.col(view.label).isNotNull()
    )
    return (
        counts.groupBy("ordinal", "feature", "category")
        .agg(
            F.sum(F.when(F.col(view.label) == 0, F.col("n")).otherwise(0)).cast("bigint").alias("n0"),
            F.sum(F.when(F.col(view.label) == 1, F.col("n")).otherwise(0)).cast("bigint").alias("n1"),
        )
        .orderBy("ordinal", "category")
    )


def chi_square_from_tables(tables: DataFrame) -> DataFrame:
    """Pearson chi-square per feature from (ordinal, feature, category, n0, n1);
    Yates' correction when dof = 1. Needs 2+ categories and both classes."""
    totals = tables.groupBy("feature").agg(F.sum("n0").alias("c0"), F.sum("n1").alias("c1"), F.count(F.lit(1)).alias("k"))
    t = tables.join(totals, "feature").select(
        "ordinal",
        "feature",
        "n0",
        "n1",
        (F.col("n0") + F.col("n1")).cast("double").alias("row_total"),
        "c0",
        "c1",
        "k",
    ).withColumn("N", F.col("c0") + F.col("c1"))
    e0 = F.col("row_total") * F.col("c0") / F.col("N")
    e1 = F.col("row_total") * F.col("c1") / F.col("N")

    def term(o, e, yates):
        d = F.abs(o - e)
        d = F.when(yates, F.greatest(F.lit(0.0), d - 0.5)).otherwise(d)
        return d * d / e

    yates = F.col("k") == 2
    per = (
        t.where((F.col("k") >= 2) & (F.col("c0") > 0) & (F.col("c1") > 0))
        .groupBy("ordinal", "feature")
        .agg(
            F.first("k").alias("k"),
            F.sum(term(F.col("n0"), e0, yates) + term(F.col("n1"), e1, yates)).alias("statistic"),
        )
    )
    staged = per.select(
        "ordinal",
        "feature",
        F.col("k").cast("int").alias("n_categories"),
        "statistic",
        (F.col("k") - 1).cast("int").alias("dof"),
    )
    p, log10_p = chi2_p(F.col("statistic"), F.col("dof"))
    return staged.select("ordinal", "feature", "n_categories", "statistic", "dof", p.alias("p"), log10_p.alias("log10_p"))


def chi_square_tests(view: Labelled, columns: list[str] | None = None) -> DataFrame:
    """Pearson chi-square test of independence between each non-numeric feature and the label."""
    return (
        chi_square_from_tables(contingency_tables(view, columns))
        .orderBy("ordinal")
        .select("feature", "n_categories", "statistic", "dof", "p", "log10_p")
    )


def group_tests(view: Labelled, moments: DataFrame | None = None) -> DataFrame:
    """Welch and chi-square rows together, by ascending log10 p, then feature.
    No multiple-testing correction; empty when nothing is testable. ``moments`` as in welch_tests."""
    welch = welch_tests(view, moments).select(
        "feature",
        F.lit("numeric").alias("type"),
        F.lit("Welch t").alias("test"),
        F.col("t").alias("statistic"),
        "p",
        "log10_p",
    )
    chi = chi_square_tests(view).select(
        "feature",
        F.lit("categorical").alias("type"),
        F.lit("Chi-square").alias("test"),
        "statistic",
        "p",
        "log10_p",
    )
    both = welch.unionByName(chi)
    # One row per feature: a single small task numbers them.
    w = Window.orderBy(F.col("log10_p").asc_nulls_last(), F.col("feature"))
    return both.withColumn("position", F.row_number().over(w).cast("int")).select(
        "position", "feature", "type", "test", "statistic", "p", "log10_p"
    ).orderBy("position")
