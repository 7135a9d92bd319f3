"""Exact deduplication through an extendible-hash index kept in shared files.

Texts are equal when they are identical after each run of blanks becomes one space.
Grouping by hash and text compares the bytes of texts whose hashes collide, and
collapses copies inside each task before anything is shuffled, so a text that makes
up a third of the corpus costs one row per task. The classes found form the index:
a directory of hash prefixes whose overfull buckets are split by doubling, and
files in which each owner task holds one range of buckets, colliding texts chained
by number.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.llm.common import BLANK_RUN, picked, saved, table

BUCKET_KEYS = 100_000


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANK_RUN, " ")


def _prefix(bits: Column | int) -> Column:
    """The leading ``bits`` of the hash as a number; 0 bits give 0."""
    bits = F.lit(bits) if isinstance(bits, int) else bits
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", F.col("hash"), 64 - bits))


def directory(keys: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Directory of the extendible hash: cell, depth, bucket.

    ``keys`` has a 64-bit ``hash`` per row. Each doubling of the directory adds one
    bit; a bucket stops splitting at the first depth where it holds at most
    ``bucket_keys`` keys. Cells are the hash prefixes at the full depth, so the
    directory has at most about 16 rows for each full bucket.
    """
    full = max(1, min(24, math.ceil(math.log2(max(1, keys.count() / bucket_keys))) + 3))
    cells = keys.groupBy(_prefix(full).alias("cell")).count()
    doublings = cells.select("cell", "count", F.explode(F.sequence(F.lit(0), F.lit(full))).alias("depth")).withColumn(
        "bucket", F.expr(f"shiftright(cell, {full} - depth)")
    )
    fits = doublings.groupBy("depth", "bucket").agg(F.sum("count").alias("keys")).where((F.col("keys") <= bucket_keys) | (F.col("depth") == full))
    first = doublings.join(fits, ["depth", "bucket"]).groupBy("cell").agg(F.min(F.struct("depth", "bucket")).alias("at"))
    return first.select("cell", F.lit(full).alias("full"), "at.depth", "at.bucket")


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """The index of distinct texts: hash, chain, text_sha256, keep_id, group_size, first_cell.

    ``keep_id`` is the smallest id of the text's rows; ``chain`` numbers different
    texts of one hash. Null texts count as empty. Rows are ordered by hash within
    files that each hold one range of directory buckets.
    """
    text = normalised(F.col(text_col))
    classes = (
        docs.select(F.col(id_col).alias("id"), text.alias("text"))
        .groupBy(F.xxhash64("text").alias("hash"), "text")
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    classes = saved(classes, "text-classes")
    cells = directory(classes, bucket_keys)
    full = cells.first()
    depth = full["full"] if full else 1
    owned = (
        classes.withColumn("cell", _prefix(depth))
        .join(cells.select("cell", F.expr(f"shiftleft(bucket, {depth} - depth)").alias("first_cell")), "cell")
        .repartitionByRange("first_cell", "hash")
        .sortWithinPartitions("first_cell", "hash")
    )
    chain = F.row_number().over(Window.partitionBy("first_cell", "hash").orderBy("keep_id"))
    return saved(owned.select("hash", chain.alias("chain"), "text_sha256", "keep_id", "group_size", "first_cell"), "text-index")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: id, keep_id, group_size, kept, text_sha256.

    The row with the smallest id of each text is kept. When that id itself repeats,
    all its rows are marked kept; ``drop_duplicates`` leaves one of them.
    """
    text = normalised(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", F.xxhash64("text").alias("hash"), F.sha2("text", 256).alias("text_sha256")
    )
    index = build_index(docs, id_col, text_col).select("hash", "text_sha256", "keep_id", "group_size")
    return rows.join(index, ["hash", "text_sha256"]).select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text no smaller id has, with all their columns; one row for each id."""
    found = saved(exact_duplicates(docs, id_col, text_col).select("id", "kept"), "text-copies")
    left = picked(docs, found.where("not kept"), "left_anti", id_col)
    unique = found.where("kept").groupBy("id").count().where("count > 1").isEmpty()
    return left if unique else left.dropDuplicates([id_col])


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which row of each text stays."""
    return exact_duplicates(table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
