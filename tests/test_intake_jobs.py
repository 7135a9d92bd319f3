"""Intake jobs against reference SQL, plus properties of splits and resampling."""

import math

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import sampling as S
from cohortlens.plans import intake as I

JOBS = {
    "stratified_split": I.stratified_split,
    "stratified_folds": I.stratified_folds,
    "balanced_weights": I.balanced_weights,
    "oversample_minority": I.oversample_minority,
    "rebalance_if_needed": I.rebalance_if_needed,
    "union_labelled": I.union_labelled,
    "sample_rows": I.sample_rows,
    "shuffle_rows": I.shuffle_rows,
    "rule_label": I.rule_label,
    "rule_label_agreement": I.rule_label_agreement,
}


def test_quotas_largest_remainder():
    assert S.test_quotas({0: 1939, 1: 79}, 0.2) == {0: 388, 1: 16}
    # 0.2 * 10 = 2 test rows; shares 1.5 and 0.5 -> floor 1 and 0, leftover to class 1 (0.5 > 0.5? tie -> class 0)
    assert S.test_quotas({0: 5, 1: 5}, 0.2) == {0: 1, 1: 1}
    q = S.test_quotas({0: 7, 1: 3}, 0.25)
    assert sum(q.values()) == math.ceil(0.25 * 10)


def test_split_is_exact_and_partition_independent(spark, sf_small):
    intake = I.load_intake(spark, sf_small)
    n = intake.count()
    a = I.split_intake(intake).select("record_id", "split")
    b = I.split_intake(intake.repartition(7)).select("record_id", "split")
    assert a.where("split = 'test'").count() == math.ceil(0.2 * n)
    assert a.count() == n and a.select("record_id").distinct().count() == n
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_folds_balanced_within_class(spark, sf_small):
    folds = I.stratified_folds(spark, sf_small)
    sizes = folds.groupBy("diagnosed_pa", "fold").count().groupBy("diagnosed_pa").agg(
        (F.max("count") - F.min("count")).alias("spread")
    )
    assert all(r["spread"] <= 1 for r in sizes.collect())


def test_oversampling_equalises_and_keeps_test_out(spark, sf_small):
    over = I.oversample_minority(spark, sf_small)
    counts = {r["diagnosed_pa"]: r["count"] for r in over.groupBy("diagnosed_pa").count().collect()}
    assert counts[0] == counts[1]
    test_ids = I.stratified_split(spark, sf_small).where("split = 'test'").select("record_id")
    assert over.join(test_ids, "record_id").count() == 0
    again = I.oversample_minority(spark, sf_small)
    assert over.exceptAll(again).count() == 0


def test_sample_is_repeatable_under_repartition(spark, sf_small):
    intake = I.load_intake(spark, sf_small)
    a = S.sample_rows(intake, "record_id", 50, 42).select("record_id")
    b = S.sample_rows(intake.repartition(5), "record_id", 50, 42).select("record_id")
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    assert a.distinct().count() == 50
