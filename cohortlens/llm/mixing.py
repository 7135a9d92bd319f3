"""Mixing sources to target weights by hash thresholds.

Every document has a fixed 60-bit hash of its id. A source's share of the mix is the
set of its documents below one threshold, so no rows are sorted and reruns agree.
The threshold is found from histograms: words summed by source and the next 12 hash
bits show in which bucket the budget runs out, and only the documents of that one
bucket are summed again by the following bits, until one document remains. A source
that must grow is taken whole once and its remainder comes from a second draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.llm.common import saved, table, word_count

HASH_BITS = 60
LEVEL_BITS = 12
#: Most sources whose thresholds are broadcast; beyond, the join is left to the planner.
BROADCAST_SOURCES = 10_000


def _place(key: Column) -> Column:
    return F.call_function("shiftrightunsigned", F.xxhash64(key), F.lit(64 - HASH_BITS))


def _source(source: Column) -> Column:
    """A source as a join key that keeps null apart from every name."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def document_sizes(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """id, source, size in words (0 for null texts) and hash place of every row, saved once."""
    rows = docs.select(
        F.col(id_col).alias("id"),
        _source(F.col(source_col)).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        _place(F.col(id_col)).alias("place"),
    )
    return saved(rows, "document-sizes")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """source, source_size, target: ``share`` of all words dealt out by weight.

    Sources in code-point order, null last, take the weights in turn. No target exceeds
    ``most`` times its source; the excess goes to the others by weight. A source is
    capped exactly if the level that would fill it is within the budget.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("nth") - 1) % len(weights) + 1).cast("int"))
    named = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy((F.col("source") == "").cast("int"), "source")
    rows = named.withColumn("nth", F.row_number().over(order)).withColumn("weight", weight)
    rows = rows.withColumn("most", F.col("source_size") * F.lit(most)).withColumn("level", F.col("most") / F.col("weight"))
    everyone = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = Window.orderBy("level", "nth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("budget", F.sum("source_size").over(everyone) * F.lit(share)).withColumn(
        "used_if_full", F.sum("most").over(upto) + F.col("level") * (F.sum("weight").over(everyone) - F.sum("weight").over(upto))
    )
    rows = rows.withColumn("capped", F.col("used_if_full") <= F.col("budget"))
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("capped"), F.col("most"))).over(everyone), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everyone)
    target = F.when(F.col("capped"), F.col("most")).otherwise(left * F.col("weight") / open_weight)
    return rows.select("source", "source_size", target.alias("target"))


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """source, source_size, target, whole (full passes), cut (last hash place of the extra pass).

    Within the last bucket, documents are taken if that brings the sum nearer to the target.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("whole", whole).select(
        "source", "source_size", "target", "whole",
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"),
        F.lit(0).cast("long").alias("prefix"),
    )
    state = saved(state, "mix-targets")
    for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        inside = sizes.join(state.select("source", "prefix", "rest"), "source").where(
            F.shiftright("place", shift + LEVEL_BITS) == F.col("prefix")
        )
        sums = inside.groupBy("source", "rest", F.shiftright("place", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        upto = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        over = sums.withColumn("total", F.sum("words").over(upto)).where("total > rest")
        edge = over.groupBy("source").agg(F.min(F.struct("bucket", "total", "words")).alias("edge"))
        state = saved(
            state.join(edge, "source", "left").select(
                "source", "source_size", "target", "whole",
                # without an edge everything inside fits: keep the whole prefix
                F.coalesce(F.col("rest") - (F.col("edge.total") - F.col("edge.words")), F.col("rest")).alias("rest"),
                F.coalesce("edge.bucket", F.shiftleft(F.col("prefix"), LEVEL_BITS)).alias("prefix"),
                F.coalesce("edge.words", F.lit(0)).alias("words"),
            ),
            "mix-edges",
        )
    nearer = F.col("rest") * 2 >= F.col("words")
    return state.select("source", "source_size", "target", "whole", F.when(nearer, F.col("prefix")).otherwise(F.col("prefix") - 1).alias("cut"))


def _with_times(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Adds ``times``, how often the mix takes each row; ``rows`` has source and place."""
    few = cuts.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    times = F.col("whole") + F.when(F.col("place") <= F.col("cut"), 1).otherwise(0)
    return rows.join(F.broadcast(cuts) if few else cuts, "source").withColumn("times", times.cast("long"))


def mix_sizes(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", **rules) -> DataFrame:
    """id, size, source_size, target, taken of every row."""
    sizes = document_sizes(docs, id_col, source_col, text_col)
    mixed = _with_times(sizes, thresholds(sizes, source_targets(sizes, **rules)))
    return mixed.select("id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", **rules) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, repeated as often as taken."""
    sizes = document_sizes(docs, id_col, source_col, text_col)
    cuts = thresholds(sizes, source_targets(sizes, **rules))
    rows = docs.select(F.struct("*").alias("row"), _source(F.col(source_col)).alias("source"), _place(F.col(id_col)).alias("place"))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int")))
    return _with_times(rows, cuts).select("row", copies.alias("copy")).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of 150% of the corpus, weighted 3, 1, 2 by source."""
    return mix_sizes(table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
