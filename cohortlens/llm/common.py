"""What the text operators share: word rules, saved intermediate tables, single evaluation."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The six ASCII characters that separate words.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shared_path(spark: SparkSession, name: str) -> str:
    """A new folder name under spark.checkpoint.dir, which every executor can reach."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return f"{base.rstrip('/')}/cohortlens/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again: cuts lineage, survives lost executors."""
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """Array of the words of a text; empty for null or blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


#: Most ids that are broadcast to pick rows where they lie.
BROADCAST_IDS = 1_000_000


def picked(docs: DataFrame, ids: DataFrame, how: str = "left_semi", id_col: str = "id") -> DataFrame:
    """Rows of ``docs`` whose id is (or with left_anti, is not) in the column ``id`` of ``ids``.

    Up to BROADCAST_IDS ids are broadcast, so texts stay where they are; more are joined by a shuffle.
    """
    ids = ids.select(F.col("id").alias("_picked"))
    few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if few else ids, F.col(id_col) == F.col("_picked"), how)


def most_frequent(counts: DataFrame, n_col: str, most: int) -> DataFrame:
    """Rows with the highest counts, at most ``most`` of them.

    The least count to take comes from a histogram of at most some hundred rows, so
    no task sorts or sends more than belongs to the result.
    """
    step = F.floor(F.log2(F.col(n_col)) * 8)
    taken, least = 0, None
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), key=lambda r: -r["step"]):
        taken += row["count"]
        if taken > most:
            break
        least = row["step"]
    return counts.where(F.lit(False) if least is None else step >= least)


def columns_of(df: DataFrame) -> list[np.ndarray]:
    """The columns of a small table without nulls as arrays, collected without a Python object per row."""
    return [column.to_numpy() for column in df.toArrow().columns]


def row_slices(batches: Iterator[pa.RecordBatch], size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Batches cut to few rows, so that a task's memory follows the texts of one slice."""
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            yield batch.slice(at, size)
