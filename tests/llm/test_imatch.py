"""I-Match fingerprints: the lexicon against plain counts, and how likeness follows shared words."""

import random

from pyspark.sql import functions as F

from cohortlens.llm import imatch

R = random.Random(4)
WORDS = [f"w{i}" for i in range(3000)]


def text(n):
    return " ".join(["The"] * 5 + R.choices(WORDS, k=n))


def test_the_lexicon_holds_the_terms_of_the_band(spark):
    texts = [text(200) for _ in range(300)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    marks = imatch.lexicon(docs, rarest=0.05, commonest=0.08).first()[0]
    spoken = spark.createDataFrame([(w,) for w in [*WORDS, "the"]], "w string").select("w", F.xxhash64("w")).collect()
    held = {w: sum(w in set(t.lower().split()) for t in texts) for w, _ in spoken}
    known = lambda h: marks[(h >> 46) % (1 << 14)] >> ((h >> 40) % 64) & 1
    inside = {w for w, h in spoken if known(h)}
    want = {w for w, n in held.items() if 15 <= n <= 24}
    assert want <= inside and len(inside - want) < 30  # few others share a bit with one of them


def test_likeness_follows_shared_words(spark):
    """Made-up texts: copies, texts with a tenth or half of their words changed, others, and odd ones."""
    bases = [text(n) for n in (40, 150, 600, 3000) for _ in range(20)]

    def changed(t, share):
        w = t.split()
        return " ".join(w[: int(len(w) * (1 - share))] + R.choices(WORDS, k=int(len(w) * share)))

    rows = [(t, t.replace(" ", " \n").upper(), changed(t, 0.1), changed(t, 0.5), text(200)) for t in bases]
    rows += [(None, "", None, "", "x"), ("unseen here", "unseen  HERE", "", None, "other")]
    frame = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    known = F.broadcast(imatch.lexicon(frame.select(F.explode(F.array("a", "e")).alias("text")), rarest=0.001, commonest=0.9))
    prints = frame.crossJoin(known).select(*[imatch.fingerprint(F.col(c), F.col("lexicon")).alias(c) for c in "abcde"])
    found = prints.select(*[imatch.likeness(F.col("a"), F.col(c)) for c in "bcde"]).collect()
    assert all(r[0] == 1 for r in found)
    mean = [sum(r[k] for r in found[:-2]) / len(bases) for k in range(4)]
    assert mean[1] > 0.6 > mean[2] > 0.15 > mean[3]
    assert found[-1][3] == 0


def test_every_row_has_a_fingerprint(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (1, "a b", 0), (2, None, 1), (3, "b  A", 2)], "doc_id long, text string, lexicon int")
    found = sorted(imatch.document_fingerprints(docs).collect())
    assert [r.id for r in found] == [1, 1, 2, 3] and found[0] == found[1] and found[0][1] == found[3][1] != found[2][1]
    assert imatch.document_fingerprints(docs.limit(0)).collect() == []
