"""Jobs over the clinical intake table: split, folds, rebalancing, weights,
samples, rule labels and the intake profile.

The training table is keyed by record_id with label diagnosed_pa and ten
features. The split is an exact, class-preserving 80/20 cut by seeded hash, so
every job that needs "the training rows" recomputes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import profile
from cohortlens.operators import sampling as S
from cohortlens.operators.prepare import rule_label as rule_label_op
from cohortlens.operators.wildcard_join import agreeing_pairs
from cohortlens.plans.views import INTAKE_FEATURES, INTAKE_KEY, INTAKE_LABEL, intake_view, load_intake
from cohortlens.sources.tables import INTAKE_SCHEMA

SEED = 42
TEST_SIZE = 0.2
FOLDS = 5
INTAKE_COLUMNS = [f.name for f in INTAKE_SCHEMA.fields]


def split_intake(intake: DataFrame, seed: int = SEED) -> DataFrame:
    """Intake rows with split, class_rank and train_rank."""
    return S.stratified_split(intake, INTAKE_LABEL, INTAKE_KEY, TEST_SIZE, seed)


def rebalance(intake: DataFrame, split: DataFrame, seed: int = SEED) -> tuple[DataFrame, dict]:
    """Training rows after the whole-table balance check (copies included when it
    oversamples) and a record of the decision."""
    imbalance_pct, entropy_bits = S.class_balance(intake, INTAKE_LABEL)
    resampled = S.needs_rebalance(imbalance_pct, entropy_bits)
    train = split.where(F.col("split") == "train")
    rows = S.oversample(train, INTAKE_LABEL, INTAKE_KEY, seed) if resampled else train.withColumn("copy_no", F.lit(0))
    return rows, {"imbalance_pct": imbalance_pct, "entropy_bits": entropy_bits, "resampled": resampled}


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_intake(load_intake(spark, data_dir))
    return split.select(INTAKE_KEY, INTAKE_LABEL, "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_intake(load_intake(spark, data_dir))
    return S.stratified_folds(split, FOLDS).select(INTAKE_KEY, INTAKE_LABEL, "fold")


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_intake(load_intake(spark, data_dir))
    train = split.where(F.col("split") == "train")
    return S.oversample(train, INTAKE_LABEL, INTAKE_KEY, SEED).select(
        F.col("copy_no").cast("int").alias("copy_no"), *INTAKE_COLUMNS
    )


def rebalance_if_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    intake = load_intake(spark, data_dir)
    rows, decision = rebalance(intake, split_intake(intake))
    counts = rows.agg(
        F.count_if(F.col(INTAKE_LABEL) == 0).alias("train_n0"),
        F.count_if(F.col(INTAKE_LABEL) == 1).alias("train_n1"),
    )
    return counts.select(
        F.lit(float(decision["imbalance_pct"])).alias("imbalance_pct"),
        F.lit(float(decision["entropy_bits"])).alias("entropy_bits"),
        F.lit(bool(decision["resampled"])).alias("resampled"),
        F.col("train_n0").cast("bigint"),
        F.col("train_n1").cast("bigint"),
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_intake(load_intake(spark, data_dir))
    train = split.where(F.col("split") == "train")
    return S.balanced_weights(train, INTAKE_LABEL).select(INTAKE_KEY, INTAKE_LABEL, "weight")


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sample_rows(load_intake(spark, data_dir), INTAKE_KEY, 200, SEED).select(*INTAKE_COLUMNS)


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    shuffled = S.shuffle_rows(load_intake(spark, data_dir), INTAKE_KEY, SEED)
    return shuffled.select(F.col("row_no").cast("bigint"), *INTAKE_COLUMNS)


def union_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    intake = load_intake(spark, data_dir)
    split = split_intake(intake)
    train, _ = rebalance(intake, split)
    test = split.where(F.col("split") == "test").withColumn("copy_no", F.lit(0))
    stacked = S.union_labelled({"train": train.drop("split"), "test": test.drop("split")})
    return stacked.select(INTAKE_KEY, "split", F.col("copy_no").cast("int"), INTAKE_LABEL)


def clinical_predicates():
    """The five clinical criteria of the rule label; null values never meet one."""
    return [
        F.col("b12_level") < 200,
        F.col("mcv") > 100,
        F.col("intrinsic_factor_ab") == 1,
        F.col("fatigue_symptom") == 1,
        F.col("autoimmune_history") == 1,
    ]


def rule_label(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = rule_label_op(load_intake(spark, data_dir), clinical_predicates(), threshold=3)
    return labelled.select(INTAKE_KEY, "rule_score", "rule_label", INTAKE_LABEL)


def rule_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = rule_label_op(load_intake(spark, data_dir), clinical_predicates(), threshold=3)
    r, y = F.col("rule_label"), F.col(INTAKE_LABEL)
    agg = labelled.agg(
        F.count_if((r == 0) & (y == 0)).alias("tn"),
        F.count_if((r == 1) & (y == 0)).alias("fp"),
        F.count_if((r == 0) & (y == 1)).alias("fn"),
        F.count_if((r == 1) & (y == 1)).alias("tp"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.select(
        "tn", "fp", "fn", "tp", F.try_divide((F.col("tn") + F.col("tp")).cast("double"), F.col("_n")).alias("agreement")
    )


def profile_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake profile (integer flags count as numeric), with table one and group
    tests written in a fresh folder under the shared folder."""
    from cohortlens.sources.storage import output_dir

    return profile_intake_dataset(spark, data_dir, output_dir(spark, "profile_intake"))


def profile_intake_dataset(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Intake profile record, with table one and group tests written under ``out_dir``."""
    from cohortlens.operators import stats
    from cohortlens.operators.roles import split_other_roles
    from cohortlens.sources import documents as D

    view = intake_view(load_intake(spark, data_dir))
    record = profile.profile_summary(view)
    binary, categorical = split_other_roles(view)
    t1 = profile.table_one(
        profile.describe_numeric(view), profile.describe_binary(view, binary), profile.describe_categorical(view, categorical)
    )
    D.write_profile(record, out_dir)
    D.write_csv(t1, f"{out_dir}/table_one")
    D.write_csv(stats.group_tests(view), f"{out_dir}/group_tests")
    return D.read_profile(spark, f"{out_dir}/profile")


def reentered_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two forms that look like one form entered twice, and whether they leak from training into test rows.

    Such forms agree in subject, diagnosis and every feature that both have filled. The earlier form comes first.
    """
    forms = split_intake(load_intake(spark, data_dir))
    pairs = agreeing_pairs(forms, ["subject_id", INTAKE_LABEL], INTAKE_FEATURES, ["recorded_at", INTAKE_KEY], ["split"])
    return pairs.select(
        F.col(f"first.{INTAKE_KEY}").alias("first_record_id"),
        F.col(f"second.{INTAKE_KEY}").alias("second_record_id"),
        F.col("first.split").alias("first_split"),
        F.col("second.split").alias("second_split"),
        (F.col("first.split") != F.col("second.split")).alias("leaks"),
    )
