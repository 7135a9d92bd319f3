"""Similarity join of texts on word n-grams, by rare-first prefix filtering.

Two texts link when their sets of n-grams are at least ``percent`` alike (Jaccard).
Such sets must share one of their few rarest n-grams, so only those prefixes are
joined. Length and positional filters drop pairs at the join, a suffix filter bounds
the difference of what lies behind the prefix, and each pair left is verified once on
the full sets.

Large groups of near copies are not expanded into pairs. Each shared n-gram first
proposes links to its most central holder only; once those links have formed
components, the remaining pairs are joined only across components. Where crowds of texts
still meet there, their n-grams are counted in full, so that each text's own ones come
first and the positional filter drops the pair. No link between different components can
be missed, and the work inside a group stays linear.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.llm.common import columns_of, most_frequent, picked, row_slices, saved, table
from cohortlens.llm.components import connected_components
from cohortlens.llm.word_hash import hashed_words, mix

#: So many of the most frequent n-grams are ordered by frequency.
FREQUENT = 1 << 18
#: Bits of the hash by which n-grams of several texts are known.
SHARED_BITS = 27
#: So many times the n-grams that prefixes need are counted.
WIDER = 2.5
#: An n-gram held by more texts of different components makes a crowd.
CROWD = 16
#: Cells into which the suffix filter divides each set.
CELLS = 48


def ngram_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct word n-grams, A-Z lower-cased.

    A text of fewer than n words has one n-gram, its whole sequence; one without
    words has none.
    """
    for words in hashed_words(column):
        grams = {}
        for width in range(1, n + 1):
            if width == n or (np.diff(words.ends) == width).any():
                mixed = np.full(max(0, len(words.hashes) - width + 1), width, np.uint64)
                for k in range(width):
                    mixed = mix(mixed * np.uint64(0x9E3779B97F4A7C15) + words.hashes[k : k + len(mixed)])
                grams[width] = mixed
        for start, end in zip(words.ends[:-1].tolist(), words.ends[1:].tolist()):
            width = min(n, end - start)
            yield np.unique(grams[width][start : end - width + 1]) if width else np.empty(0, np.uint64)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))


def _summaries(docs: DataFrame, n: int) -> DataFrame:
    """id, size, digest and cells (counts of each set's n-grams by hash) of every text."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            sets = list(ngram_sets(batch.column(1), n))
            cells = [np.bincount((s >> np.uint64(32)) % np.uint64(CELLS), minlength=CELLS).astype("<i4").tolist() for s in sets]
            digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            size = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, pa.array(digests, pa.binary()), pa.array(cells, pa.list_(pa.int32()))], names)

    names = ["id", "size", "digest", "cells"]
    return docs.mapInArrow(summarise, "id long, size long, digest binary, cells array<int>")


def _frequencies(docs: DataFrame, n: int, share: float = 1) -> DataFrame:
    """gram, n: how many texts hold each n-gram that several hold, for the given share with the lowest hashes."""
    highest = np.uint64(min(1, share) * (2**64 - 2049))

    def low(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            found = [grams[: np.searchsorted(grams, highest, "right")] for grams in ngram_sets(batch.column(1), n)]
            grams, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "n"])

    return docs.mapInArrow(low, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where("n > 1")


class _Order:
    """Ranks of n-grams, rare ones first: those of one text, those of several, then the most frequent by count.

    Takes some 20 MB whatever the number of texts. An n-gram that agrees with a shared one in
    SHARED_BITS bits of its hash counts as shared too; that changes the order, never a link.
    """

    def __init__(self, counts: DataFrame):
        grams, n = columns_of(most_frequent(counts.where("n > 2"), "n", FREQUENT).select("gram", "n"))
        order = np.argsort(grams.view(np.uint64))
        self.frequent, self.counts = grams.view(np.uint64)[order], n[order]
        place = F.col("gram").bitwiseAND(F.lit((1 << SHARED_BITS) - 1))
        mark = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
        at, marks = columns_of(counts.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(mark).alias("marks")))
        self.shared = np.zeros(1 << (SHARED_BITS - 6), np.int64)
        self.shared[at] = marks

    def ranks(self, grams: np.ndarray) -> np.ndarray:
        place = grams & np.uint64((1 << SHARED_BITS) - 1)
        found = self.shared.view(np.uint64)[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, grams), len(self.frequent) - 1)
            return np.where(self.frequent[at] == grams, self.counts[at], found.astype(np.int64))
        return found


def _prefixes(docs: DataFrame, n: int, percent: int, order: _Order) -> DataFrame:
    """id and the rarest n-grams of each text, as many as two alike sets must share one of."""
    sent = docs.sparkSession.sparkContext.broadcast(order)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            kept = []
            for grams in ngram_sets(batch.column(1), n):
                length = len(grams) - (percent * len(grams) + 99) // 100 + 1 if len(grams) else 0
                kept.append(grams[np.argsort(sent.value.ranks(grams), kind="stable")[:length]].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.list_(pa.int64()))], ["id", "prefix"])

    return docs.mapInArrow(cut, "id long, prefix array<long>")


def _sets(docs: DataFrame, n: int) -> DataFrame:
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            sets = [grams.view(np.int64) for grams in ngram_sets(batch.column(1), n)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "grams"])

    return docs.mapInArrow(whole, "id long, grams array<long>")


def _may_link(percent: int, size_a: Column, at_a: Column, size_b: Column, at_b: Column) -> Column:
    """Length and positional filter at the first n-gram that two ordered sets share."""
    alike = F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent
    return alike & (F.least(size_a - at_a, size_b - at_b) * (100 + percent) >= (size_a + size_b) * percent)


def _verified(pairs: DataFrame, docs: DataFrame, facts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are alike."""
    a, b = (facts.select(F.col("id").alias(x), F.col("size").alias(f"size_{x}"), F.col("cells").alias(f"cells_{x}")) for x in "ab")
    apart = F.aggregate(F.zip_with("cells_a", "cells_b", lambda x, y: F.abs(x - y)), F.lit(0), lambda s, x: s + x)
    both = F.col("size_a") + F.col("size_b")
    # alike sets differ in at most this share of their joint size
    close = pairs.join(a, "a").join(b, "b").where(apart * (100 + percent) <= both * (100 - percent))
    close = saved(close.select("a", "b", "size_a", "size_b"), "ngram-candidates")
    ids = saved(close.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "ngram-candidate-ids")
    grams = saved(_sets(picked(docs, ids), n), "ngram-sets")
    joined = close.join(grams.toDF("b", "grams_b"), "b").join(grams.toDF("a", "grams_a"), "a")
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    return saved(joined.where(common * (100 + percent) >= both * percent).select("a", "b"), "ngram-links")


def _postings(docs: DataFrame, facts: DataFrame, n: int, percent: int, order: _Order) -> DataFrame:
    """gram, id, size, at: the prefixes of the texts in ``facts``, and the place of each n-gram in its set."""
    held = _prefixes(docs, n, percent, order).join(facts.select("id", "size"), "id").dropDuplicates(["id"])
    return held.select("id", "size", F.posexplode("prefix").alias("at", "gram")).select("gram", "id", "size", "at")


def _across(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Postings of n-grams that texts of different components hold, with the component."""
    placed = postings.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("gram").agg(F.min("component").alias("first"), F.max("component").alias("last")).where("first != last").select("gram")
    return placed.join(mixed, "gram")


def _joined(postings: DataFrame, percent: int) -> DataFrame:
    """a, b: texts of different components that share an n-gram and may link."""
    x, y = postings.alias("x"), postings.alias("y")
    across = (F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") < F.col("y.component"))
    across = across & _may_link(percent, F.col("x.size"), F.col("x.at"), F.col("y.size"), F.col("y.at"))
    return x.join(y, across).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """id, n_shingles, component_id: the smallest id reachable over links, for every id.

    Null, empty and blank texts link with nothing. Texts with equal sets form one class
    and are compared once; rows that repeat an id with the same text count once.
    """
    texts = _texts(docs, id_col, text_col)
    rows = saved(_summaries(texts, n), "ngram-summaries")
    facts = rows.where("size > 0").groupBy("digest").agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("cells").alias("cells"))
    facts = saved(facts, "ngram-classes")
    # prefixes take n-grams by hash where their frequency is unknown, so the lower hashes are worth counting
    order = _Order(saved(_frequencies(texts, n, WIDER * (100 - percent) / 100), "ngram-counts"))
    postings = _postings(texts, facts, n, percent, order)
    central = Window.partitionBy("gram").orderBy("at", "id")
    postings = postings.select(
        "gram", "id", "size", "at", F.first(F.struct("id", "size", "at")).over(central).alias("hub"), F.lead("id").over(central).alias("next")
    )
    postings = saved(postings.where("next is not null or hub.id != id").drop("next"), "ngram-postings")

    to_hub = postings.where("hub.id != id").where(_may_link(percent, F.col("size"), F.col("at"), F.col("hub.size"), F.col("hub.at")))
    links = _verified(to_hub.select(F.col("hub.id").alias("a"), F.col("id").alias("b")).distinct(), texts, facts, n, percent)
    groups = saved(connected_components(links), "ngram-groups")

    of_component = groups.select("id", "component")
    open_ = saved(_across(postings.drop("hub"), of_component), "ngram-open-postings")
    crowds = open_.groupBy("gram").count().where(F.col("count") > CROWD).select("gram")
    pairs = _joined(open_.join(crowds, "gram", "left_anti"), percent)
    # texts that meet in crowds are told apart by their rarest n-grams, so for them all n-grams are counted
    crowded = saved(open_.join(crowds, "gram", "left_semi").select("id").distinct(), "ngram-crowded-ids")
    some = saved(picked(texts, crowded), "ngram-crowded-texts")
    order = _Order(saved(_frequencies(some, n), "ngram-crowded-counts"))
    again = saved(_across(_postings(some, facts, n, percent, order), of_component), "ngram-crowded-postings")
    pairs = pairs.union(_joined(again, percent)).distinct()
    links = links.union(_verified(pairs, texts, facts, n, percent))
    groups = connected_components(links).withColumnRenamed("id", "class_id")

    classes = facts.select("digest", F.col("id").alias("class_id")).join(groups, "class_id", "left")
    classes = classes.select("digest", F.coalesce("component", "class_id").alias("component_id"))
    return rows.join(classes, "digest", "left").select("id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 90% equal three-word shingles."""
    return similar_groups(table(spark, data_dir, "documents"), n=3, percent=90).withColumnRenamed("id", "doc_id")
