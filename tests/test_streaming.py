"""Streaming jobs equal the batch results, across restarts and split arrivals."""

import os
import shutil
import tempfile

import pandas as pd
import pyarrow.parquet as pq

from cohortlens.plans import panels as P
from cohortlens.plans import scores as SC
from cohortlens.streaming import jobs as SJ
from tests.helpers import assert_frames_match, spark_frame


def _chunked_copy(src_dir: str, table: str, dest: str, parts: int) -> None:
    """Write the table as ``parts`` files in arrival order, as a feed would deliver it."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(dest, f"{table}-{i:03d}.parquet"))


def test_class_balance_stream_equals_batch_and_survives_restart(spark, sf_small):
    feed = tempfile.mkdtemp(prefix="feed-")
    state = tempfile.mkdtemp(prefix="state-")
    t = pq.read_table(os.path.join(sf_small, "panels.parquet"))
    half = t.num_rows // 2
    pq.write_table(t.slice(0, half), os.path.join(feed, "panels-000.parquet"))
    SJ.stream_class_balance(spark, feed, state).collect()
    # Restart with more files: earlier rows must not be counted again.
    pq.write_table(t.slice(half), os.path.join(feed, "panels-001.parquet"))
    got = spark_frame(SJ.stream_class_balance(spark, feed, state))
    batch = P.load_panels(spark, sf_small).groupBy("diagnosed_pa").count()
    total = sum(r["count"] for r in batch.collect())
    expected = pd.DataFrame(
        [(r["diagnosed_pa"], r["count"], round(100.0 * r["count"] / total, 2)) for r in batch.collect()],
        columns=["diagnosed_pa", "n", "pct"],
    )
    assert_frames_match(got, expected, rel=1e-12, abs_=1e-9)
    shutil.rmtree(feed)
    shutil.rmtree(state)


def test_scorecard_stream_equals_batch(spark, sf_small):
    feed = tempfile.mkdtemp(prefix="feed-")
    state = tempfile.mkdtemp(prefix="state-")
    _chunked_copy(sf_small, "predictions", feed, 3)
    SJ.stream_model_scorecard(spark, feed, state).collect()
    # A repeat of already-seen rows arriving later changes nothing.
    t = pq.read_table(os.path.join(sf_small, "predictions.parquet"))
    pq.write_table(t.slice(0, 500), os.path.join(feed, "predictions-999.parquet"))
    got = spark_frame(SJ.stream_model_scorecard(spark, feed, state))
    card = SC.model_scorecard(spark, sf_small).select("run_id", "family", "n", "positives", "log_loss", "brier", "accuracy")
    assert_frames_match(got, spark_frame(card), rel=1e-9, abs_=1e-12)
    shutil.rmtree(feed)
    shutil.rmtree(state)


def _batches(state: str) -> list[str]:
    return [f for f in os.listdir(os.path.join(state, "checkpoint", "commits")) if f.isdigit()]


def test_small_prediction_files_share_a_batch(spark, sf_tiny):
    feed, state = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="state-")
    _chunked_copy(sf_tiny, "predictions", feed, 6)
    assert SJ.stream_model_scorecard(spark, feed, state).count() > 0
    assert _batches(state) == ["0"]


def test_small_panel_files_share_a_batch(spark, sf_tiny):
    feed, state = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="state-")
    _chunked_copy(sf_tiny, "panels", feed, 6)
    found = SJ.stream_class_balance(spark, feed, state)
    assert found.agg({"n": "sum"}).first()[0] == pq.read_metadata(os.path.join(sf_tiny, "panels.parquet")).num_rows
    assert _batches(state) == ["0"]
