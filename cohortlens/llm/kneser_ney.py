"""Quality classifier: interpolated modified Kneser-Ney over character trigrams and word pairs.

The model learns from trusted texts and has two parts. Spelling: each task counts the
character trigrams of its own texts; the counts are summed in shards by their
two-symbol context and joined there with the continuation counts of the lower orders.
Its alphabet has 128 symbols, so the finished table (8 MB) is sent to every task.

Context: words, and single characters of scripts without blanks, are counted in pairs
under hashes of 32 bits a word, so no two share a count by their alphabet. These tables
grow with the trusted texts: tasks hold the most frequent entries, and texts that have
others are joined to them in shards. Texts are rejected above a threshold taken from
trusted texts in the same language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.llm.common import columns_of, most_frequent, picked, row_slices, saved, table
from cohortlens.llm.word_hash import mix

#: Printable ASCII has its own symbols, other characters share the remaining ones.
ALPHABET = 128
START = 1
#: So many keys of word contexts are sent to every task; the others are joined.
FREQUENT = 1 << 22
#: Bits of a key by which tasks tell whether it has to be joined.
MARK_BITS = 27
SCORES = ["n_symbols", "bits", "spelling", "any", "held", "keys", "times"]
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def code_points(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4")


def stands_alone(points: np.ndarray) -> np.ndarray:
    """Characters that count as words: scripts written without blanks (Han, kana, Thai and others), and Hangul."""
    return (points >= 0x2E80) | ((points >= 0x0E00) & (points < 0x1200)) | ((points >= 0x1780) & (points < 0x1800))


def symbols(text: str | None) -> np.ndarray:
    """Symbol codes of a text, led by two start symbols; control characters are blanks."""
    points = code_points(text)
    codes = np.where(points >= 127, 2 + points % 30, np.maximum(points, 32))
    return np.concatenate([[START, START], codes]).astype(np.int64)


def trigrams(text: str | None) -> np.ndarray:
    s = symbols(text)
    return (s[:-2] * ALPHABET + s[1:-1]) * ALPHABET + s[2:]


def count_trigrams(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """a, b, c, n: how often symbol c follows a and b."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ALPHABET**3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(total, *np.unique(trigrams(text.as_py()), return_counts=True))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    gram = F.col("gram")
    summed = docs.select(text_col).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    size = ALPHABET
    return summed.select(F.expr(f"gram div {size * size}").alias("a"), F.expr(f"gram div {size} % {size}").alias("b"), (gram % size).alias("c"), "n")


def _discounts(counts: DataFrame) -> tuple[float, float, float]:
    """What counts of 1, 2 and more lose to unseen n-grams, from how many n-grams occur once to four times."""
    t = counts.agg(*[F.count(F.when(F.col("n") == k, 1)).alias(f"t{k}") for k in (1, 2, 3, 4)]).first()
    y = t["t1"] / (t["t1"] + 2 * t["t2"]) if t["t1"] else 0.5
    rule = [k - (k + 1) * y * t[f"t{k + 1}"] / t[f"t{k}"] if t[f"t{k}"] else 0.5 * k for k in (1, 2, 3)]
    d1, d2, d3 = (min(max(d, 0.1), k - 0.05) for k, d in zip((1, 2, 3), rule))
    return d1, d2, d3


def _discounted(counts: DataFrame, context: list[str]) -> DataFrame:
    """Discounted share of each count within its context, and the context's weight for the lower order."""
    d1, d2, d3 = _discounts(counts)
    discount = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
    totals = counts.groupBy(context).agg(F.sum("n").alias("total"), F.sum(discount).alias("held"))
    joined = counts.join(totals, context) if context else counts.crossJoin(totals)
    return joined.select(*counts.drop("n").columns, ((F.col("n") - discount) / F.col("total")).alias("share"), (F.col("held") / F.col("total")).alias("rest"))


def train(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """log2 probability of every trigram's last symbol, as a table of ALPHABET^3.

    Every symbol keeps some probability in any context; without training text all are
    equally likely.
    """
    three = saved(count_trigrams(docs, text_col), "trigram-counts")
    two = saved(three.groupBy("b", "c").agg(F.count(F.lit(1)).alias("n")), "bigram-continuations")
    one = two.groupBy("c").agg(F.count(F.lit(1)).alias("n"))
    size = ALPHABET
    p = np.full(size, 1 / size)
    for counts, context in ((one, []), (two, ["b"]), (three, ["a", "b"])):
        rows = _discounted(counts, context).toPandas()
        shape = (size,) * (len(context) + 1)
        share, rest = np.zeros(shape), np.ones(shape[:-1])
        if len(rows):
            at = tuple(rows[c].to_numpy() for c in [*context, "c"])
            share[at] = rows["share"]
            rest[at[:-1]] = rows["rest"] if context else rows["rest"].iloc[0]
        p = share + rest[..., None] * p
    return np.log2(p).astype(np.float32).ravel()


def hashed_pairs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and of the one before it, 0 before the first; case and punctuation count."""
    points = code_points(text).astype(np.uint64)
    points = points[np.argmax(points > 32) :] if (points > 32).any() else points[:0]
    if not len(points):
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    inside = points > 32
    alone = stands_alone(points)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | alone[1:] | alone[:-1]
    starts = np.flatnonzero(begins)
    place = np.arange(1, len(points) + 1) - np.repeat(starts, np.diff(np.append(starts, len(points))))
    marks = mix(points * GOLDEN) * (mix(place.astype(np.uint64) * GOLDEN) | np.uint64(1))
    words = mix(np.add.reduceat(np.where(inside, marks, np.uint64(0)), starts))
    return np.concatenate([[np.uint64(0)], words[:-1]]), words


def _codes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Pairs of words as one number: 32 bits of the hash of each."""
    high = np.uint64(32)
    return (a >> high << high | b >> high).view(np.int64)


def count_pairs(docs: DataFrame) -> DataFrame:
    """pair, n, total, n1, n2, n3: how often each pair of words occurs, and how its first word goes on.

    ``total`` counts the pairs that begin with the same word; n1, n2 and n3 count the
    different ones that occur once, twice and more often.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            pairs, n = np.unique(np.concatenate([_codes(*hashed_pairs(text.as_py())) for text in batch.column(0)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    first = F.shiftright("pair", 32)
    counted = docs.select("text").mapInArrow(count, "pair long, n long").repartition(first).groupBy(first.alias("a"), "pair").agg(F.sum("n").alias("n"))
    alike = Window.partitionBy("a")
    kinds = {"total": F.sum("n"), "n1": F.count_if(F.col("n") == 1), "n2": F.count_if(F.col("n") == 2), "n3": F.count_if(F.col("n") > 2)}
    return counted.select("pair", "n", *[c.over(alike).alias(name) for name, c in kinds.items()])


def word_contexts(docs: DataFrame) -> DataFrame:
    """key, n, bits: what the word before tells about a word, from texts to learn from.

    For a pair (both words in the key) ``bits`` is log2 of the word's Kneser-Ney probability
    after the other over its probability after any word, less what the key of the first word
    alone (with 0 for the second) has: the weight of words not seen after it. Pairs that occur
    once are left out, like unseen ones, as they tell no more about other texts.
    """
    pairs = saved(count_pairs(docs), "word-pairs")
    d1, d2, d3 = _discounts(pairs)
    second = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    before = pairs.groupBy(second.alias("b")).agg(F.count(F.lit(1)).alias("before"))
    weight = F.col("n1") * d1 + F.col("n2") * d2 + F.col("n3") * d3
    often = pairs.where("n > 1").select("pair", second.alias("b"), "n", weight.alias("weight")).join(before, "b")
    seen = F.col("n") - F.when(F.col("n") == 2, d2).otherwise(d3)
    gain = F.log2(1 + seen / F.col("weight") * pairs.count() / F.col("before"))
    first = F.call_function("shiftleft", F.shiftright("pair", 32), F.lit(32))
    alone = pairs.where("total > 1").groupBy(first.alias("key")).agg(F.first("total").alias("n"), F.log2(F.first(weight / F.col("total"))).alias("bits"))
    return saved(often.select(F.col("pair").alias("key"), "n", gain.alias("bits")).union(alone), "word-contexts")


def _place(key):
    """Where a key of word_contexts has its mark; for columns."""
    return key.bitwiseXOR(F.shiftrightunsigned(key, 23)).bitwiseAND(F.lit((1 << MARK_BITS) - 1))


class _Contexts:
    """The given keys of word_contexts, which every task holds, and marks for those of ``rest``.

    Takes some 80 MB whatever the number of texts; a key may share the mark of another.
    """

    def __init__(self, top: DataFrame, rest: DataFrame):
        keys, n, bits = columns_of(top.select("key", F.col("n").cast("int"), F.col("bits").cast("float")))
        order = np.argsort(keys)
        self.keys, self.n, self.bits = keys[order], n[order], bits[order]
        mark = F.call_function("shiftleft", F.lit(1).cast("long"), (_place(F.col("key")) % 64).cast("int"))
        at, marks = columns_of(rest.groupBy(F.shiftright(_place(F.col("key")), 6).alias("at")).agg(F.bit_or(mark).alias("marks")))
        self.marks = np.zeros(1 << (MARK_BITS - 6), np.int64)
        self.marks[at] = marks

    def of(self, text: str | None) -> tuple[float, float, np.ndarray, np.ndarray]:
        """Bits by all keys of a text, bits by those that other texts have too, and the keys to look up in the rest."""
        a, b = hashed_pairs(text)
        keys, times = np.unique(np.concatenate([_codes(a, np.zeros_like(b)), _codes(a, b)]), return_counts=True)
        known = np.zeros(len(keys), bool)
        any_ = held = 0.0
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[at] == keys
            bits = (times * self.bits[at])[known]
            any_, held = float(bits.sum()), float(bits[(self.n[at] > times)[known]].sum())
        u = keys.view(np.uint64)
        place = (u ^ u >> np.uint64(23)) & np.uint64((1 << MARK_BITS) - 1)
        more = ~known & (self.marks.view(np.uint64)[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1)
        return any_, held, keys[more], times[more]


def perplexities(docs: DataFrame, model: np.ndarray, contexts: _Contexts, columns: list[Column], text_col: str = "text") -> DataFrame:
    """The given columns with n_symbols, bits, spelling, any, held, keys and times; perplexity is 2^bits.

    ``bits`` is the mean per symbol by spelling; ``spelling`` leaves out characters that are
    words of their own. The others are what _Contexts tells of a text.
    """
    sent, known = docs.sparkSession.sparkContext.broadcast(model), docs.sparkSession.sparkContext.broadcast(contexts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value
        for batch in row_slices(batches):
            sizes, bits, spelling, found = [], [], [], []
            for text in batch.column(0):  # one text's trigrams at a time: they take eight times its size
                text = text.as_py()
                own = table[trigrams(text)]
                sizes.append(len(own))
                bits.append(-float(own.sum(dtype=np.float64)) / max(1, len(own)))
                own = own[~stands_alone(code_points(text))]
                spelling.append(-float(own.sum(dtype=np.float64)) / max(1, len(own)))
                found.append(known.value.of(text))
            any_, held, keys, times = zip(*found) if found else ([], [], [], [])
            kinds = [pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            facts = [pa.array(v, kind) for v, kind in zip([sizes, bits, spelling, any_, held, keys, times], kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *facts], [*batch.schema.names[1:], *SCORES])

    rows = docs.select(F.col(text_col).alias("_text"), *columns)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(score, f"{fields}, n_symbols long, bits double, spelling double, any double, held double, keys array<long>, times array<long>")


def _scored(rows: DataFrame, trusted: DataFrame) -> DataFrame:
    """id, lang, n_symbols, bits and spelling of every row; ``bits`` takes the word before into account.

    What a text alone could have taught the model counts as unseen, so texts that it has
    learnt from are judged like others. Keys that few texts have are joined in shards.
    """
    learnt = picked(rows, trusted)
    known = word_contexts(learnt)
    top = saved(most_frequent(known, "n", FREQUENT), "frequent-contexts")
    least = top.agg(F.min("n")).first()[0]
    rest = known.where(F.lit(True) if least is None else F.col("n") < least)
    scores = perplexities(rows, train(learnt), _Contexts(top, rest), [F.col("id"), F.col("lang"), F.monotonically_increasing_id().alias("row")])
    scores = saved(scores, "spelling")
    if not rest.isEmpty():
        asked = scores.select("row", F.explode(F.arrays_zip("keys", "times")).alias("x")).select("row", F.col("x.keys").alias("key"), F.col("x.times").alias("m"))
        bits = F.col("m") * F.col("bits")
        more = asked.join(rest, "key").groupBy("row").agg(F.sum(bits).alias("more"), F.sum(F.when(F.col("n") > F.col("m"), bits).otherwise(0.0)).alias("more_held"))
        scores = scores.join(more, "row", "left").withColumns({"any": F.col("any") + F.coalesce("more", F.lit(0.0)), "held": F.col("held") + F.coalesce("more_held", F.lit(0.0))})
    scores = scores.join(trusted.select("id", F.lit(True).alias("learnt")), "id", "left")
    saving = F.when(F.col("learnt"), F.col("held")).otherwise(F.col("any"))
    return scores.select("id", "lang", "n_symbols", (F.col("bits") - saving / F.greatest("n_symbols", F.lit(1))).alias("bits"), "spelling")


def classify(
    docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", quantile: float = 0.99
) -> DataFrame:
    """id, lang, n_symbols, bits, threshold, spelling, spelling_threshold, kept of every row.

    ``trusted`` has the ``id`` of texts to learn from. ``spelling`` is the mean bits per
    symbol by the symbols before, without characters that are words of their own;
    ``bits`` has all symbols and takes the word before into account as well. A
    text is kept while both are at most the ``quantile`` of its language's trusted texts,
    read one standard error higher as few texts place it loosely; so familiar words don't
    excuse odd spelling, nor the reverse. Bits of short texts are drawn towards the
    median, as few symbols say little. Languages without trusted texts, null included,
    use all trusted texts; without any trusted text everything is kept. Null and empty
    texts have 0 bits and are kept.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    trusted = saved(trusted.select(F.col("id").cast("long")).distinct(), "trusted-ids")
    scores = saved(_scored(rows, trusted), "perplexities")
    known = scores.join(trusted, "id", "left_semi").where("n_symbols > 0")
    ranks = [0.5, *np.linspace(quantile, 1, 101).tolist()]
    error = F.sqrt(F.lit(quantile * (1 - quantile)) / F.count("bits"))
    at = F.least(F.lit(101), F.ceil(error / (1 - quantile) * 100) + 1).cast("int")

    def cuts(column: str) -> Column:
        found = F.percentile_approx(column, ranks, 10_000)
        return F.when(F.count("bits") > 0, F.array(found[0], F.get(found, at))).alias(f"{column}_cuts")

    both = [cuts("bits"), cuts("spelling")]
    by_lang = known.groupBy(F.col("lang").alias("of")).agg(*both)
    overall = known.agg(*both).first()
    joined = scores.join(by_lang, F.col("lang").eqNullSafe(F.col("of")), "left")

    def judged(column: str) -> tuple[Column, Column]:
        """The threshold of a column, and whether a text is within it."""
        own = F.coalesce(f"{column}_cuts", F.array(*[F.lit(float(x)) for x in overall[f"{column}_cuts"] or [0.0, float("inf")]]))
        settled = own[0] + (F.col(column) - own[0]) * F.col("n_symbols") / (F.col("n_symbols") + 60)
        return own[1], (settled <= own[1]) | (F.col("n_symbols") == 0)

    (threshold, usual), (spelling_threshold, spelt_well) = judged("bits"), judged("spelling")
    return joined.select(
        "id", "lang", "n_symbols", "bits", threshold.alias("threshold"), "spelling", spelling_threshold.alias("spelling_threshold"),
        (usual & spelt_well).alias("kept"),
    )


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    labels = table(spark, data_dir, "labels")
    return labels.where("quality = 1 and coalesce(toxic, 0) = 0").select(F.col("doc_id").alias("id"))


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document against its language's threshold, and whether it is kept."""
    found = classify(table(spark, data_dir, "documents"), trusted_ids(spark, data_dir))
    as_perplexity = {"bits": "perplexity", "threshold": "threshold", "spelling": "spelling_perplexity", "spelling_threshold": "spelling_threshold"}
    return found.select(F.col("id").alias("doc_id"), "lang", "n_symbols", *[F.pow(F.lit(2.0), c).alias(n) for c, n in as_perplexity.items()], "kept")
