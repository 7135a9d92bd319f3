"""Quality rules learned as a decision list over text statistics.

Sequential covering: a rule starts empty and grows by the threshold test that gains
most information about low-quality texts among the labelled rows no earlier rule has
caught; its last tests are pruned while that does not lower its precision on rows
held back from growing. Accepted rules become one ordered Spark conditional
expression that any table of statistics can be filtered with.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.common import BLANKS, let, saved, table, words

SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Test:
    """One threshold test: ``feature`` above or not above ``value``."""

    feature: str
    above: bool
    value: float

    def column(self) -> Column:
        feature = F.expr(FEATURES[self.feature])
        return feature > self.value if self.above else feature <= self.value


def _per(part: str, whole: str) -> str:
    return f"if({whole} > 0, {part} / {whole}, 0D)"


#: What rules may test, as SQL over the statistics of ``text_statistics``.
FEATURES = {
    "symbols_per_word": _per("n_symbols", "n_words"),
    "marks_per_word": _per("n_marks", "n_words"),
    "capitals_per_char": _per("n_capitals", "word_chars"),
    "mean_word_length": _per("word_chars", "n_words"),
    "repeated_share": _per("n_repeat_words", "n_words"),
    "dup_line_share": _per("n_dup_lines", "n_lines"),
}


def _repeat_words(word: Column) -> Column:
    """Words inside three-word windows found twice or more in the text, the first one included."""

    def spread(window: Column) -> Column:
        # equal windows lie side by side once sorted by hash; each covers up to its three words
        alike = F.filter(
            window,
            lambda x, i: F.coalesce(x["h"] == F.get(window, i - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(window, i + 1)["h"], F.lit(False)),
        )
        at = F.sort_array(F.transform(alike, lambda x: x["at"]))
        return let(at, lambda p: F.aggregate(F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))), F.lit(0), lambda a, b: a + b))

    def count(w: Column) -> Column:
        first = F.slice(w, 1, F.size(w) - 2)
        hashes = F.transform(first, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
        return let(
            hashes,
            lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
                let(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at")))), spread)
            ),
        )

    return F.when(F.size(word) < 4, F.lit(0)).otherwise(let(word, count))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and the counts that rules are built on, over whole texts; null texts count as empty.

    Windows are compared by 64-bit hashes within one text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(F.col(id_col).alias("id"), text.alias("text"), words(text).alias("word"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    count = lambda pattern: F.length("text") - F.length(F.regexp_replace("text", pattern, ""))
    numbers = {
        "n_words": F.size("word"),
        "word_chars": F.length(F.array_join("word", "")),
        "n_symbols": count(SYMBOLS),
        "n_marks": count("[!?]"),
        "n_capitals": count(r"\p{Lu}"),
        "n_lines": let(lines, F.size),
        "n_dup_lines": let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))),
        "n_repeat_words": _repeat_words(F.col("word")),
    }
    return split.select("id", *[c.cast("long").alias(name) for name, c in numbers.items()])


def _cuts(rows: DataFrame, steps: int) -> dict[str, list[float]]:
    """Candidate thresholds of each feature: its distinct quantiles over all labelled rows."""
    at = [i / steps for i in range(1, steps)]
    found = rows.agg(*[F.percentile_approx(name, at, 10_000).alias(name) for name in FEATURES]).first()
    return {name: sorted(set(found[name] or [])) for name in FEATURES}


def _best_test(rows: DataFrame, cuts: dict[str, list[float]]) -> Test | None:
    """The test with the highest information gain for bad rows, from one count per feature and bin."""
    below_value = lambda feature, values: F.size(F.filter(F.array(*[F.lit(v) for v in values]), lambda v: v < F.col(feature)))
    bins = [F.struct(F.lit(f).alias("feature"), below_value(f, vs).alias("bin")) for f, vs in cuts.items() if vs]
    if not bins:
        return None
    counted = rows.select(F.explode(F.array(*bins)).alias("at"), "bad").groupBy("at", "bad").count().collect()
    counts = {(r["at"]["feature"], r["at"]["bin"], r["bad"]): r["count"] for r in counted}
    best, most = None, 0.0
    for f, vs in cuts.items():
        total = {bad: sum(counts.get((f, b, bad), 0) for b in range(len(vs) + 1)) for bad in (True, False)}
        if not total[True] or not total[False]:
            continue
        base = math.log2(total[True] / (total[True] + total[False]))
        below = {True: 0, False: 0}
        for b, value in enumerate(vs):
            for bad in below:
                below[bad] += counts.get((f, b, bad), 0)
            for above in (True, False):
                p, n = ((total[True] - below[True], total[False] - below[False]) if above else (below[True], below[False]))
                gain = p * (math.log2(p / (p + n)) - base) if p else 0.0
                if gain > most * (1 + 1e-9):
                    best, most = Test(f, above, value), gain
    return best


def learn_rules(
    statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", good_col: str = "quality",
    most_rules: int = 8, most_tests: int = 4, precision: float = 0.9, least_share: float = 0.005, steps: int = 64,
) -> list[list[Test]]:
    """Rules that each reject texts, in order; empty if the labels hold no or only bad rows.

    Uses every labelled row; rows with a null label are left out. A third of them, by
    id hash, only prunes. Learning ends when a rule finds less than ``least_share`` of
    all bad rows or falls below ``precision`` on the pruning rows.
    """
    known = labels.where(F.col(good_col).isNotNull()).select(F.col(id_col).alias("id"), (F.col(good_col) == 0).alias("bad")).dropDuplicates(["id"])
    rows = statistics.join(known, "id").select(
        "bad", (F.pmod(F.xxhash64("id"), F.lit(3)) == 0).alias("held"), *[F.expr(c).cast("double").alias(n) for n, c in FEATURES.items()]
    )
    rows = saved(rows, "labelled-statistics")
    cuts = _cuts(rows, steps)
    test_on = lambda t: (F.col(t.feature) > t.value) if t.above else (F.col(t.feature) <= t.value)
    n_bad = rows.where("bad").count()
    rules: list[list[Test]] = []
    while len(rules) < most_rules and n_bad:
        rule: list[Test] = []
        inside = rows.where("not held")
        while len(rule) < most_tests and (test := _best_test(inside, cuts)):
            rule.append(test)
            inside = inside.where(test_on(test))
        if not rule:
            break
        # how each leading part of the rule does on the rows held back from growing
        parts, match = [], F.lit(True)
        for i, test in enumerate(rule):
            match = match & test_on(test)
            parts += [F.count(F.when(match & F.col("bad"), 1)).alias(f"bad{i}"), F.count(F.when(match, 1)).alias(f"all{i}")]
        seen = rows.where("held").agg(*parts).first()
        pure = [(seen[f"bad{i}"] + 1) / (seen[f"all{i}"] + 2) for i in range(len(rule))]
        keep = max(range(len(rule)), key=lambda i: (round(pure[i], 3), -i))
        caught = seen[f"bad{keep}"]
        if seen[f"all{keep}"] == 0 or caught / seen[f"all{keep}"] < precision or caught < least_share * n_bad / 3:
            break
        rule = rule[: keep + 1]
        rules.append(rule)
        match = F.lit(True)
        for test in rule:
            match = match & test_on(test)
        rows = rows.where(~match)
    return rules


def verdict(rules: list[list[Test]]) -> Column:
    """The decision list as one expression over statistics: false for the first rule that fits, else true."""
    listed = None
    for rule in rules:
        fits = rule[0].column()
        for test in rule[1:]:
            fits = fits & test.column()
        listed = F.when(fits, False) if listed is None else listed.when(fits, False)
    return F.lit(True) if listed is None else listed.otherwise(True)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, a fixed minimum standard and the learned verdict."""
    statistics = saved(text_statistics(table(spark, data_dir, "documents")), "text-statistics")
    rules = learn_rules(statistics, table(spark, data_dir, "labels"))
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return statistics.select(
        F.col("id").alias("doc_id"), *shown, failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"),
        "n_lines", "n_marks", "n_capitals",
    )
