"""Hard negatives for contrastive training: the rows of other labels that score nearly like the positives.

Scores are exact integer inner products, computed as a residue-number-system matrix
product: components are taken modulo a few small primes, so that plain float32
multiplication is exact, and Chinese remaindering puts the signed scores together.

Anchors and rows meet in blocks of bounded size. A first pass finds each anchor's
positives, a second one the best rows inside the score windows that these open; each
pair of blocks keeps a few candidates per anchor, so scores are never written.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.llm.common import saved

#: Components multiplied between two reductions. Residues are at most 510, and 64 * 510^2 < 2^24.
DEPTH = 64
LARGEST_PRIME = 1021
#: Components from here on take no part: 256 squares of them still fit a 64-bit score.
LIMIT = float(1 << 27)
ROWS_PER_BLOCK = 4096
ANCHORS_PER_BLOCK = 1024


def primes_for(bound: int) -> list[int]:
    """The largest primes up to LARGEST_PRIME whose product covers all numbers from -bound to bound."""
    found = []
    n = LARGEST_PRIME
    while math.prod(found) <= 2 * bound:
        if all(n % k for k in range(2, math.isqrt(n) + 1)):
            found.append(n)
        n -= 1
    return found


def _balanced(x: np.ndarray, prime: int) -> np.ndarray:
    """Float32 integers below 2^24 modulo an odd prime, as numbers from -(prime - 1) / 2 to (prime - 1) / 2."""
    for _ in range(2):  # the first quotient may be rounded the wrong way, the second is small and exact
        whole = np.rint(x * np.float32(1 / prime))
        whole *= np.float32(prime)
        x = x - whole
    return x


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact int64 products of the rows of two integer matrices of equal width."""
    peak = [int(np.abs(m).max(initial=0)) for m in (a, b)]
    primes = primes_for(max(1, a.shape[1] * peak[0] * peak[1]))
    digits: list[np.ndarray] = []
    for prime in primes:
        x, y = (((m + prime // 2) % prime - prime // 2).astype(np.float32) for m in (a, b))
        rest = _balanced(x[:, :DEPTH] @ y[:, :DEPTH].T, prime)
        for at in range(DEPTH, a.shape[1], DEPTH):
            rest = _balanced(rest + x[:, at : at + DEPTH] @ y[:, at : at + DEPTH].T, prime)
        for digit, smaller in zip(digits, primes):
            inverse = pow(smaller, -1, prime)
            inverse -= prime * (inverse > prime // 2)
            rest = _balanced((rest - digit) * np.float32(inverse), prime)
        digits.append(rest)
    scores = digits.pop().astype(np.int64)
    while digits:
        scores *= primes[len(digits) - 1]
        scores += digits.pop().astype(np.int64)
    return scores


class _Block:
    """One packed block: ids in ascending order, once each, with their labels and integer vectors."""

    def __init__(self, packed: pa.ListScalar, scale: float):
        rows = packed.values
        ids, labels, vectors = rows.field("id").to_numpy(), rows.field("label").to_numpy(), rows.field("vector")
        lengths = vectors.value_lengths().to_numpy()
        parts = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale).astype(np.int64)
        matrix = np.zeros((len(ids), int(lengths.max(initial=0))), np.int64)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = parts
        own = np.concatenate([[True], ids[1:] != ids[:-1]])
        self.ids, self.labels, self.matrix = ids[own], labels[own], matrix[own]

    def scores(self, other: _Block) -> np.ndarray:
        width = max(self.matrix.shape[1], other.matrix.shape[1])
        return inner_products(*(np.pad(x.matrix, ((0, 0), (0, width - x.matrix.shape[1]))) for x in (self, other)))


def _blocks(rows: DataFrame, most: int, name: str) -> DataFrame:
    """block, rows: the rows dealt by a hash of their id to blocks of about ``most``; repeated ids share a block."""
    n = max(1, math.ceil(rows.count() / most))
    packed = rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias("block")).agg(F.sort_array(F.collect_list(F.struct(*rows.columns))).alias("rows"))
    return saved(packed, name)


def _meet(anchors: DataFrame, rows: DataFrame, find: Callable, schema: str) -> DataFrame:
    """What ``find(anchors, rows)`` returns for every pair of blocks, as rows of ``schema``."""
    last = anchors.agg(F.max("block")).first()[0] or 0
    dealt = rows.select("rows", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("block"))
    pairs = dealt.join(anchors.select("block", F.col("rows").alias("anchors")), "block").select("anchors", "rows")
    names = [field.split()[0] for field in schema.split(", ")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                found = find(*pair)
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)], names)

    return pairs.mapInArrow(search, schema)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    scale: float = 256, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Components become floor(scale * x), and a row's score is its inner product with the
    anchor; ties go to the smaller id. An anchor's positives are its best ``positives`` other
    rows of its label. For each of them the best ``negatives`` rows of other labels are
    returned that score from ``low`` to ``high`` percent of the positive.

    Rows with a null label, a null vector or a component that is null, not finite or
    LIMIT and more take no part. Of rows that repeat an id, the one with the least label,
    then vector, counts. Shorter vectors are filled up with zeros.
    """
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double") * scale) >= LIMIT)
    usable = F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & ~F.exists(vector_col, odd)
    named = [F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector")]
    rows = vectors.where(usable & F.col(id_col).isNotNull())
    anchors = rows.where(is_anchor).select(*named)
    packed = _blocks(rows.select(*named), ROWS_PER_BLOCK, "vector-blocks")

    def best_alike(a: pa.ListScalar, b: pa.ListScalar) -> list[tuple]:
        a, b = _Block(a, scale), _Block(b, scale)
        scores, found = a.scores(b), []
        of = {label: np.flatnonzero(b.labels == label) for label in np.unique(a.labels)}
        for own, label, line in zip(a.ids, a.labels, scores):
            at = of[label][b.ids[of[label]] != own]
            at = at[np.argsort(-line[at], kind="stable")[:positives]]
            found.append((np.full(len(at), own), b.ids[at], line[at]))
        return found

    alike = _meet(_blocks(anchors, ANCHORS_PER_BLOCK, "anchor-blocks"), packed, best_alike, "id long, other long, score long")
    first = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "other"))
    best = alike.withColumn("rank", first).where(F.col("rank") <= positives)
    opened = saved(best.groupBy("id").agg(F.collect_list(F.struct("other", "score")).alias("positives")), "positives")
    # an anchor without positives has no windows
    windows = _blocks(anchors.join(opened, "id"), ANCHORS_PER_BLOCK, "anchor-windows")

    def best_within(a: pa.ListScalar, b: pa.ListScalar) -> list[tuple]:
        opened = dict(zip(a.values.field("id").to_pylist(), a.values.field("positives")))
        a, b = _Block(a, scale), _Block(b, scale)
        scores, found = a.scores(b), []
        for own, label, line in zip(a.ids, a.labels, scores):
            others, marks = (opened[int(own)].values.field(c).to_numpy() for c in ("other", "score"))
            least, most = -(-low * marks // 100), high * marks // 100
            at = np.flatnonzero((line >= least.min()) & (line <= most.max()) & (b.labels != label))
            at = at[np.argsort(-line[at], kind="stable")]
            held = line[at]
            for other, mark, start, end in zip(others, marks, np.searchsorted(-held, -most), np.searchsorted(-held, -least, "right")):
                taken = at[start : min(end, start + negatives)]
                found.append((np.full(len(taken), own), np.full(len(taken), other), np.full(len(taken), mark), b.ids[taken], line[taken]))
        return found

    near = _meet(windows, packed, best_within, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    ranked = near.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
