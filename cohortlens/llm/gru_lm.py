"""Document likelihoods from a gated recurrent language model.

The output softmax is factored by word classes: the network predicts the class of the
next word from everything before it in the document, and the word itself follows from
corpus-wide counts within its class. A word's class is given by its ending, so unseen
words have one too. Counts cover every training document. The network is small and
trained in numpy by truncated backpropagation: windows of a few steps, the state
carried from one to the next, so the likelihood is that of the whole document.

Training is spread over the cluster. In each of two rounds every task continues from
the same weights on its own documents, and the results are averaged by their number of
words; each training document is used once.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.common import most_frequent, saved, table
from cohortlens.llm.word_hash import hashed_words, mix

#: Classes 0 to CLASSES - 2 are word endings, the last one is the end of a document.
CLASSES = 64
END = CLASSES - 1
HIDDEN = 16
WINDOW = 16
LANES = 256
#: So many of the most frequent words are looked up in each task; rarer ones by a join.
FREQUENT = 1 << 18


def word_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens of a text column, and where each text's tokens begin.

    A key is a word's hash with its lowest bits replaced by the word's class. Every
    text, null ones too, closes with the end token.
    """
    keys, sizes = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for words in hashed_words(column):
        ending = mix(words.tails.astype(np.uint64)) % np.uint64(END)
        own = ((words.hashes & ~np.uint64(CLASSES - 1)) | ending).view(np.int64)
        keys.append(np.insert(own, words.ends[1:], END))
        sizes.append(np.diff(words.ends) + 1)
    return np.concatenate(keys), np.append(0, np.cumsum(np.concatenate(sizes)))


def read_texts(docs: DataFrame) -> DataFrame:
    """Two kinds of rows: each text's classes, a byte per token; key and n of the tokens to learn from.

    ``docs`` has id, text and learn, whether the text is for training.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ends = word_keys(batch.column(1))
            classes = (keys & (CLASSES - 1)).astype(np.uint8)
            learn = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            sequences = pa.array([classes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(learn.astype("i8")), sequences], names)
            seen, n = np.unique(keys[np.repeat(learn, np.diff(ends))], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n.astype("i8")), pa.nulls(len(n), pa.binary())], names)

    names = ["key", "n", "classes"]
    return docs.mapInArrow(read, "key long, n long, classes binary")


@dataclass
class Network:
    """Weights of the recurrent network; ``flat`` holds them all, the others are views."""

    flat: np.ndarray

    SHAPES = {"enter": (CLASSES, 3 * HIDDEN), "again": (HIDDEN, 3 * HIDDEN), "leave": (HIDDEN, CLASSES), "bias": (CLASSES,)}

    def __post_init__(self) -> None:
        at = 0
        for name, shape in self.SHAPES.items():
            setattr(self, name, self.flat[at : at + math.prod(shape)].reshape(shape))
            at += math.prod(shape)

    @classmethod
    def fresh(cls, class_counts: np.ndarray) -> Network:
        """Small random weights, and biases that already give the classes' overall shares."""
        size = sum(math.prod(s) for s in cls.SHAPES.values())
        net = cls(np.random.default_rng(7).normal(0, 0.15, size).astype(np.float32))
        net.leave[:] *= 0.1
        net.bias[:] = np.log((class_counts + 1) / (class_counts + 1).sum())
        return net


def lanes(codes: list[np.ndarray], width: int = LANES) -> tuple[np.ndarray, np.ndarray]:
    """Documents laid into parallel lanes: (class, document) by step and lane, -1 behind the last.

    Long documents go first, each into the lane that is shortest so far; longer lanes
    come first.
    """
    width = max(1, min(width, len(codes)))
    ends = [(0, lane) for lane in range(width)]
    places = []
    for doc in sorted(range(len(codes)), key=lambda d: -len(codes[d])):
        end, lane = heapq.heappop(ends)
        places.append((doc, lane, end))
        heapq.heappush(ends, (end + len(codes[doc]), lane))
    rank = {lane: at for at, (_, lane) in enumerate(sorted(ends, reverse=True))}
    steps = max(end for end, _ in ends)
    steps += -steps % WINDOW
    code, owner = np.full((steps, width), -1, np.int16), np.full((steps, width), -1, np.int32)
    for doc, lane, at in places:
        code[at : at + len(codes[doc]), rank[lane]] = codes[doc]
        owner[at : at + len(codes[doc]), rank[lane]] = doc
    return code, owner


def windows(net: Network, code: np.ndarray, owner: np.ndarray) -> Iterator[tuple]:
    """Run the network over all lanes, one window at a time, carrying the state along.

    Yields the window's classes and documents, its exponentials and logarithms of class
    shares, and what backpropagation needs. A new document starts from an empty state;
    lanes that have ended are left out.
    """
    begins = np.ones_like(code, dtype=bool)
    begins[1:] = owner[1:] != owner[:-1]
    before = np.where(begins, END, np.roll(code, 1, axis=0))
    keep = (~begins).astype(np.float32)[..., None]
    n = HIDDEN
    h = np.zeros((code.shape[1], n), np.float32)
    ones = np.ones((CLASSES, 1), np.float32)
    for at in range(0, len(code), WINDOW):
        width = int((owner[at] >= 0).sum())
        here = np.s_[at : at + WINDOW, :width]
        h, last, kept = h[:width], before[here], keep[here]
        trace, states = [], np.empty((WINDOW, width, n), np.float32)
        entering = net.enter.take(last.ravel(), axis=0).reshape(WINDOW, width, 3 * n)
        for t in range(WINDOW):
            old = h * kept[t]
            again, enter = old @ net.again, entering[t]
            gates = np.tanh(0.5 * (enter[:, : 2 * n] + again[:, : 2 * n])) * 0.5 + 0.5
            update, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(enter[:, 2 * n :] + reset * again[:, 2 * n :])
            h = new + update * (old - new)
            states[t] = h
            trace.append((old, update, reset, new, again[:, 2 * n :]))
        logits = states.reshape(-1, n) @ net.leave
        logits += net.bias
        powers = np.exp(logits)
        total = powers @ ones
        goal = code[here].ravel()
        logs = logits[np.arange(len(goal)), goal] - np.log(total[:, 0])
        yield goal, owner[here].ravel(), logs, (powers, total, states, trace, last, kept)


def gradient(net: Network, goal: np.ndarray, powers: np.ndarray, total: np.ndarray, states: np.ndarray, trace: list, last: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Gradient of the window's loss, summed over ``goal`` (-1 where no token follows)."""
    grad = Network(np.zeros_like(net.flat))
    n, width = HIDDEN, states.shape[1]
    real = np.flatnonzero(goal >= 0)
    wrong = powers / total
    wrong[real, goal[real]] -= 1
    if len(real) < len(goal):
        wrong[goal < 0] = 0
    grad.leave[:] = states.reshape(-1, n).T @ wrong
    grad.bias[:] = wrong.sum(axis=0)
    above = (wrong @ net.leave.T).reshape(WINDOW, width, n)
    back = np.zeros((width, n), np.float32)
    entered = np.empty((WINDOW, width, 3 * n), np.float32)
    for t in range(WINDOW - 1, -1, -1):
        old, update, reset, new, inner = trace[t]
        dh = above[t] + back
        dnew = dh * (1 - update) * (1 - new * new)
        dgate = entered[t]
        dgate[:, :n] = dh * (old - new) * update * (1 - update)
        dgate[:, n : 2 * n] = dnew * inner * reset * (1 - reset)
        dgate[:, 2 * n :] = dnew
        through = dgate.copy()
        through[:, 2 * n :] *= reset
        grad.again[:] += old.T @ through
        back = (dh * update + through @ net.again.T) * kept[t]
    chosen = np.zeros((last.size, CLASSES), np.float32)
    chosen[np.arange(last.size), last.ravel()] = 1
    grad.enter[:] = chosen.T @ entered.reshape(-1, 3 * n)
    return grad.flat


def fit(net: Network, documents: Iterator[list[np.ndarray]], rate: float = 0.004) -> int:
    """Adam steps over groups of class sequences, in place; returns the number of tokens.

    Windows count by their tokens, so the few long documents at the end move little.
    """
    mean, square, step, seen = np.zeros_like(net.flat), np.zeros_like(net.flat), 0, 0
    for codes in documents:
        for goal, _, _, state in windows(net, *lanes(codes)):
            g = gradient(net, goal, *state) / (LANES * WINDOW)
            step += 1
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            net.flat -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-5)
        seen += sum(map(len, codes))
    return seen


def class_scores(net: Network, codes: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each document's whole class sequence."""
    total = np.zeros(len(codes) + 1)
    for goal, doc, logs, _ in windows(net, *lanes(codes)):
        total += np.bincount(doc + 1, np.where(goal >= 0, logs, 0), len(codes) + 1)
    return total[1:] / math.log(10)


def train_network(texts: DataFrame, class_counts: np.ndarray) -> Network:
    """Two rounds of local training with averaged weights: a sixteenth of the documents first, then the rest.

    ``texts`` has key (the document's id) and classes.
    """
    net = Network.fresh(class_counts)
    for first in (True, False):
        start = net.flat

        def learn(batches: Iterator[pa.RecordBatch], start: np.ndarray = start) -> Iterator[pa.RecordBatch]:
            own = Network(start.copy())
            groups = ([np.frombuffer(c, np.uint8) for c in b.column(0).to_pylist()] for b in batches if b.num_rows)
            if seen := fit(own, groups):
                weight = own.flat.astype(np.float64) * seen
                columns = [pa.array(np.arange(len(weight))), pa.array(weight), pa.array(np.full(len(weight), seen))]
                yield pa.RecordBatch.from_arrays(columns, ["at", "weighted", "tokens"])

        part = F.pmod(F.xxhash64("key"), F.lit(16)) == 0
        learnt = texts.where(part if first else ~part).select("classes").mapInArrow(learn, "at long, weighted double, tokens long")
        mean = learnt.groupBy("at").agg((F.sum("weighted") / F.sum("tokens")).alias("w")).toPandas()
        if len(mean):
            flat = np.empty_like(start)
            flat[mean["at"]] = mean["w"]
            net = Network(flat)
    return net


def document_scores(docs: DataFrame) -> DataFrame:
    """id, n_tokens, n_known, train_tokens, base_score, score of every row of ``docs`` (id, text, learn).

    Scores are log10 probabilities of whole texts, learnt from the rows where ``learn``
    holds. ``base_score`` uses word counts alone with half a count added, ``score`` the
    recurrent model. Null and empty texts consist of their end. Words are told apart by
    58-bit hashes within their class. Every row is learnt from and scored on its own,
    also rows that repeat an id.
    """
    read = saved(read_texts(docs.select(F.col("id").cast("long"), "text", "learn")), "text-classes")
    counts = saved(read.where("classes is null").groupBy("key").agg(F.sum("n").alias("n")), "word-counts")
    by_class = counts.groupBy(F.col("key").bitwiseAND(F.lit(CLASSES - 1)).alias("class"))
    by_class = by_class.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct")).toPandas()
    class_n, class_distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    class_n[by_class["class"]], class_distinct[by_class["class"]] = by_class["n"], by_class["distinct"]
    n_all = int(class_n.sum())
    per_token = math.log10(n_all + 0.5 * (class_distinct.sum() + 1))
    per_class = np.log10(class_n + 0.5 * (class_distinct + 1))
    net = train_network(read.where("classes is not null and n = 1"), class_n)

    top = most_frequent(counts, "n", FREQUENT).toPandas().sort_values("key")
    sent = docs.sparkSession.sparkContext.broadcast((top["key"].to_numpy("i8"), np.log10(top["n"].to_numpy() + 0.5), net.flat))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per text, with the keys of its rarer words."""
        frequent, logs, flat = sent.value
        own = Network(flat)
        for batch in batches:
            if not (rows := batch.num_rows):
                continue
            keys, ends = word_keys(batch.column(1))
            classes, size = keys & (CLASSES - 1), np.diff(ends)
            flow = class_scores(own, np.split(classes, ends[1:-1]))
            doc = np.repeat(np.arange(rows), size)
            known, common = np.zeros(len(keys), bool), np.zeros(rows)
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
                known = frequent[at] == keys
                common = np.bincount(doc[known], logs[at[known]], rows)
            within = np.bincount(doc, per_class[classes], rows)
            n_rare = np.bincount(doc[~known], minlength=rows)
            rare = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_rare)), pa.int32()), pa.array(keys[~known]))
            columns = [batch.column(0), batch.column(2), *map(pa.array, (size, size - n_rare, common, flow - within)), rare]
            yield pa.RecordBatch.from_arrays(columns, ["id", "row", "n_tokens", "n_frequent", "common", "flow", "rare"])

    fields = "id long, row long, n_tokens long, n_frequent long, common double, flow double, rare array<long>"
    # row numbers are fixed once they are written
    numbered = docs.select(F.col("id").cast("long"), "text", F.monotonically_increasing_id().alias("row"))
    scored = saved(numbered.mapInArrow(score, fields), "frequent-word-scores")
    rare = scored.select("row", F.explode("rare").alias("key")).join(counts, "key", "left")
    sums = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log"), F.count("n").alias("n_rare"))
    words = F.col("common") + F.coalesce("rare_log", F.lit(0.0))
    return scored.drop("rare").join(sums, "row", "left").select(
        "id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(n_all).cast("long").alias("train_tokens"),
        (words - F.col("n_tokens") * per_token).alias("base_score"), (words + F.col("flow")).alias("score"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document under models that never saw a held-out fifth of them."""
    held = F.pmod(F.crc32(F.col("id").cast("string")), F.lit(5)) == 1
    docs = table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return document_scores(docs.withColumn("learn", ~held)).select(F.col("id").alias("doc_id"), held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
