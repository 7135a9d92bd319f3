"""I-Match fingerprints of documents from randomised lexicons.

A term counts while its share of documents lies within a band: very frequent terms say
nothing about a text, very rare ones are mostly slips. The band's terms form the lexicon,
of which CELLS random parts are taken; each part gives one hash of the sorted distinct
terms that a text has in it. Texts alike share most of these hashes.

Long texts would fill every part, so that one changed word changes all hashes. A text is
therefore read through a lexicon thinned by halves until its terms just fill the parts,
and through the next thinner ones as well, so that texts of different length can still be
compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import BLANKS, let, saved

#: Random parts of the lexicon, one hash each.
CELLS = 32
#: Thinner and thinner lexicons through which a text is read.
LEVELS = 3
#: Hexadecimal digits of a hash; EMPTY stands for a part without terms of the text.
DIGITS = 4
EMPTY = "-" * DIGITS
#: The lexicon is kept as 2^14 numbers of 64 bits, one bit for each value of a term's hash.
WORD_BITS = 14


def _bits(term: Column, start: int, n: int) -> Column:
    """``n`` bits of a hash from bit ``start`` on."""
    return F.shiftrightunsigned(term, start).bitwiseAND(F.lit((1 << n) - 1))


def _power(exponent: Column) -> Column:
    """2 to the exponent, as a 64-bit number."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), exponent.cast("int"))


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-cased words of a text."""
    spaced = F.lower(F.coalesce(text, F.lit("")))
    for blank in BLANKS[1:]:  # splitting at one plain character is several times faster than at a pattern
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    hashes = F.transform(F.split(spaced, " "), lambda w: F.xxhash64(w))
    return F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))


def lexicon(docs: DataFrame, text_col: str = "text", rarest: float = 1 / 1000, commonest: float = 1 / 20) -> DataFrame:
    """One row with the column ``lexicon``: the terms held by a share of documents from ``rarest`` to ``commonest``.

    It takes 128 KB whatever the number of documents. Terms whose hashes agree in 20 bits
    are in or out together.
    """
    total = docs.count()
    held = docs.select(F.explode(terms(F.col(text_col))).alias("term")).groupBy("term").count()
    band = held.where(F.col("count").between(rarest * total, commonest * total))
    marks = F.bit_or(_power(_bits(F.col("term"), 40, 6)))
    found = band.groupBy(_bits(F.col("term"), 46, WORD_BITS).alias("at")).agg(marks.alias("marks"))
    every = docs.sparkSession.range(1 << WORD_BITS).select(F.col("id").alias("at"), F.lit(0).cast("long").alias("marks"))
    dense = found.union(every).groupBy("at").agg(F.bit_or("marks").alias("marks"))
    packed = F.transform(F.sort_array(F.collect_list(F.struct("at", "marks"))), lambda x: x["marks"])
    return saved(dense.agg(packed.alias("lexicon")), "lexicon")


def fingerprint(text: Column, lexicon: Column) -> Column:
    """Fingerprint of a text: its thinning level and LEVELS times CELLS hashes.

    Equal texts have equal fingerprints. Texts without a term of the lexicon, null and
    empty ones included, get a hash of all their words instead.
    """

    def known(term: Column) -> Column:
        marks = F.element_at(lexicon, (_bits(term, 46, WORD_BITS) + 1).cast("int"))
        return F.getbit(marks, _bits(term, 40, 6).cast("int")) == 1

    def hashes(kept: Column) -> Column:
        part = lambda cell: F.filter(kept, lambda t: _bits(t, 30, 5) == cell)
        digits = lambda own: F.when(F.size(own) == 0, EMPTY).otherwise(F.lpad(F.hex(_bits(F.xxhash64(own), 0, 4 * DIGITS)), DIGITS, "0"))
        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(CELLS - 1)), lambda cell: let(part(cell), digits)), "")

    def thinned(found: Column, level: Column, levels: int) -> Column:
        """The hashes of ``levels`` lexicons, each half as large as the one before."""
        kept = F.filter(found, lambda t: _bits(t, 0, 24) % _power(level) == 0)
        return let(kept, lambda k: F.concat(hashes(k), thinned(k, level + 1, levels - 1)) if levels > 1 else hashes(k))

    def written(found: Column) -> Column:
        level = F.greatest(F.lit(0), F.ceil(F.log2(F.size(found) / CELLS))).cast("int")
        return let(level, lambda n: F.concat(F.lpad(n.cast("string"), 2, "0"), thinned(found, n, LEVELS)))

    def either(every: Column) -> Column:
        return let(F.sort_array(F.filter(every, known)), lambda found: F.when(F.size(found) == 0, F.hex(F.xxhash64(F.sort_array(every)))).otherwise(written(found)))

    return let(terms(text), either)


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: the share of equal hashes among the lexicon parts in which either text has terms.

    Fingerprints LEVELS and more apart have nothing in common, nor have those of
    texts without a term of the lexicon, unless they are equal.
    """
    level = lambda f: F.substring(f, 1, 2).cast("int")

    def compared(common: Column) -> Column:
        def parts(f: Column) -> Column:
            start = 3 + (common - level(f)) * CELLS * DIGITS
            return F.transform(F.sequence(F.lit(0), F.lit(CELLS - 1)), lambda k: F.substr(f, start + k * DIGITS, F.lit(DIGITS)))

        pairs = F.filter(F.arrays_zip(parts(a).alias("a"), parts(b).alias("b")), lambda p: (p["a"] != EMPTY) | (p["b"] != EMPTY))
        equal = lambda found: F.coalesce(F.try_divide(F.size(F.filter(found, lambda p: p["a"] == p["b"])), F.size(found)), F.lit(0.0))
        return let(pairs, equal)

    whole = 2 + LEVELS * CELLS * DIGITS
    comparable = (F.length(a) == whole) & (F.length(b) == whole)
    near = F.when(comparable, F.when(F.abs(level(a) - level(b)) < LEVELS, let(F.greatest(level(a), level(b)), compared)))
    return F.when(a == b, 1.0).otherwise(F.coalesce(near, F.lit(0.0)))


def document_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and fingerprint of every row, with a lexicon taken from all rows."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.crossJoin(F.broadcast(lexicon(rows))).select("id", fingerprint(F.col("text"), F.col("lexicon")).alias("fingerprint"))
