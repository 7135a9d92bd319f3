"""Incremental class balance and model scorecard with Structured Streaming.

Both read a table folder as a file stream: the files that have landed are taken in
arrival order, in batches of up to a gigabyte. The running state (class counts,
per-model sums, keys already seen) lives in the stream's checkpoint under the
shared folder, so a stopped job restarts where it left off without counting a
row twice. Each micro-batch overwrites the sink with the complete current
result, which makes a replayed batch harmless.

The final tables equal the batch results over everything that has arrived,
whatever the order or the batch sizes: counts and sums are order-free.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.functions.numeric import log_loss_term, pct
from cohortlens.sources.storage import is_folder, stable_dir
from cohortlens.sources.tables import PANEL_SCHEMA, PREDICTION_SCHEMA, table_path


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """A table as a stream of its Parquet files: those in the folder ``<name>.parquet``, or,
    without such a folder, those beside each other in ``data_dir`` whose names begin with ``name``.

    Every batch visits the whole state and reports on it to the driver, so small files share a batch."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
    folder = table_path(data_dir, name)
    if is_folder(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(data_dir)


def _overwrite_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def run_to_end(query_df: DataFrame, state_dir: str, sink: str, mode: str = "complete") -> None:
    """Process everything available now, then stop; state and progress persist in ``state_dir``."""
    q = (
        query_df.writeStream.outputMode(mode)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .foreachBatch(_overwrite_sink(sink))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def class_balance_stream(rows: DataFrame, label: str) -> DataFrame:
    """Running rows per label value (null its own group); no watermark, so late rows count."""
    return rows.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def class_balance_result(counts: DataFrame, label: str) -> DataFrame:
    # One row per label value: the total over this tiny table is a single small task.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(label, F.col("n").cast("bigint"), pct(F.col("n"), total).alias("pct"))


def stream_class_balance(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Class counts and shares of the panel feed, maintained as files arrive."""
    state = state_dir or stable_dir(spark, "stream_class_balance", _tag(data_dir))
    sink = os.path.join(state, "result")
    rows = table_stream(spark, data_dir, "panels", PANEL_SCHEMA).select(F.col("diagnosed_pa").cast("int"))
    run_to_end(class_balance_stream(rows, "diagnosed_pa"), state, sink)
    return class_balance_result(spark.read.parquet(sink), "diagnosed_pa")


def scorecard_stream(preds: DataFrame) -> DataFrame:
    """Running per-(run, family) sums over de-duplicated, usable predictions.

    Repeats are dropped across batches by keeping every (run, family, subject)
    key seen in the state store; the sums are then order-free.
    """
    usable = preds.where(F.col("prob").isNotNull() & ~F.isnan("prob"))
    unique = usable.dropDuplicates(["run_id", "family", "subject_id"])
    y = F.col("label").cast("double")
    p = F.col("prob")
    return unique.groupBy("run_id", "family").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("positives"),
        F.sum(log_loss_term(F.col("label"), p)).alias("_ll"),
        F.sum((y - p) * (y - p)).alias("_sq"),
        F.sum(F.when(F.when(p > 0.5, 1).otherwise(0) == F.col("label"), 1).otherwise(0)).alias("_correct"),
    )


def scorecard_result(sums: DataFrame) -> DataFrame:
    n = F.col("n")
    return sums.select(
        "run_id",
        "family",
        n.cast("bigint").alias("n"),
        F.col("positives").cast("bigint").alias("positives"),
        (F.col("_ll") / n).alias("log_loss"),
        (F.col("_sq") / n).alias("brier"),
        (F.col("_correct") / n).alias("accuracy"),
    )


def stream_model_scorecard(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-run, per-family test metrics maintained while predictions arrive."""
    state = state_dir or stable_dir(spark, "stream_model_scorecard", _tag(data_dir))
    sink = os.path.join(state, "result")
    preds = table_stream(spark, data_dir, "predictions", PREDICTION_SCHEMA)
    run_to_end(scorecard_stream(preds), state, sink)
    return scorecard_result(spark.read.parquet(sink))


def _tag(data_dir: str) -> str:
    import hashlib

    return hashlib.md5(os.path.abspath(data_dir).encode()).hexdigest()[:12]
