"""Secret scan with multipart credential linking.

Three kinds of secret are certain enough to report alone: assignments to a
credential name, access key ids and long hexadecimal strings. Logins, key-like
tokens and service addresses are weak on their own; they are reported only when
the parts that complete a credential lie within ``reach`` code points in the same
text:

* ``login`` (a user or client name) needs a secret;
* ``key`` (a 40-character mixed token or a vaguely named assignment) needs an
  identifier: a login or an access key id;
* ``endpoint`` (a service address) needs both an identifier and a secret.

Parts are joined on their intervals by running ends and starts over each text's sorted
parts, so the work follows the number of parts and no pairs are written out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.llm.common import table

#: Certain kinds, in report order: pattern, the group whose length counts, least length.
CERTAIN = {
    "assign": (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Kinds that count only beside the parts that complete them.
WEAK = {
    "login": (r"""((?i)user_?name|user|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""", 2, 3),
    "key": (r"""(?<![A-Za-z0-9/+])(?=[a-z0-9/+]*[A-Z])(?=[A-Z0-9/+]*[a-z])(?=[A-Za-z/+]*[0-9])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+])|(?:(?i)\bpwd|\bpass|\bcredential|\bprivate_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}""", 0, 6),
    "endpoint": (r"""[A-Za-z][A-Za-z0-9+.:-]{1,20}://[^\x20\x09-\x0D"'<>]+""", 0, 8),
}
KINDS = {**CERTAIN, **WEAK}


def _found(text: Column, kind: str) -> Column:
    """Matches of one kind as (kind, nth, gap before it, length, long enough)."""
    pattern, group, least = KINDS[kind]
    match = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    zipped = F.arrays_zip(match.alias("match"), part.alias("part"), F.split(text, pattern, -1).alias("gap"))
    rows = F.transform(
        F.filter(zipped, lambda z: z["match"].isNotNull()),
        lambda z, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("nth"),
            F.length(z["gap"]).alias("gap"),
            F.length(z["match"]).alias("length"),
            (F.length(z["part"]) >= least).alias("ok"),
        ),
    )
    return F.when(text.rlike(pattern), rows)


def credential_parts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All parts found, certain and weak: id, version, kind, start, end.

    ``start`` and ``end`` count code points, end exclusive. Matches of one kind never
    overlap; the leftmost wins, and one that is too short is dropped after matching.
    A text without parts keeps one row with a null kind. ``version`` is a hash of the
    text, so rows that repeat an id with another text stay apart and exact repeats
    count once.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    empty = F.array().cast("array<struct<kind:string,nth:int,gap:int,length:int,ok:boolean>>")
    source = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    parts = F.concat(*[F.coalesce(_found(F.col("text"), kind), empty) for kind in KINDS])
    rows = (
        source.select("id", F.xxhash64("text").alias("version"), F.explode_outer(parts).alias("part"))
        .select("id", "version", "part.*")
        .repartition("id", "version")
        .dropDuplicates(["id", "version", "kind", "nth"])
    )
    before = Window.partitionBy("id", "version", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(before)
    return (
        rows.withColumn("end", end)
        .where("ok or kind is null")
        .select("id", "version", "kind", (F.col("end") - F.col("length")).alias("start"), "end")
    )


def link_credentials(parts: DataFrame, reach: int = 300) -> DataFrame:
    """The certain parts, and the weak ones with their complements at most ``reach`` away.

    The distance runs from the end of the earlier part to the start of the later one,
    so a long secret doesn't hide what follows it. Parts that overlap are 0 apart.
    """
    text, place = Window.partitionBy("id", "version"), ["start", "end", "kind"]
    earlier = text.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    later = text.orderBy(*[F.desc(c) for c in place]).rowsBetween(Window.unboundedPreceding, -1)

    def beside(*kinds: str) -> Column:
        own = F.col("kind").isin(*kinds)
        last_end = F.max(F.when(own, F.col("end"))).over(earlier)
        next_start = F.min(F.when(own, F.col("start"))).over(later)
        return F.coalesce(F.col("start") - last_end <= reach, F.lit(False)) | F.coalesce(next_start - F.col("end") <= reach, F.lit(False))

    identifier, secret = beside("access", "login"), beside("assign", "hex", "key")
    complete = (
        F.when(F.col("kind") == "login", secret)
        .when(F.col("kind") == "key", identifier)
        .when(F.col("kind") == "endpoint", identifier & secret)
        .otherwise(True)
    )
    # a text without any reported part still needs its row
    return parts.withColumn("complete", complete).select(
        "id", "version", *[F.when(F.col("complete"), F.col(c)).alias(c) for c in ("kind", "start", "end")]
    )


def _listed(kinds: list[str]) -> Column:
    """kind:start:end of the given kinds by start, then kind in report order, comma-joined."""
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    row = F.when(F.col("kind").isin(kinds), F.struct("start", rank.alias("rank"), "end", "kind"))
    return F.array_join(
        F.transform(F.sort_array(F.collect_list(row)), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the certain kinds, a digest of them, all spans."""
    found = link_credentials(credential_parts(table(spark, data_dir, "documents")))
    counts = [F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{k}") for k in CERTAIN]
    return (
        found.groupBy("id", "version")
        .agg(*counts, F.sha2(_listed(list(CERTAIN)), 256).alias("base_sha256"), _listed(list(KINDS)).alias("spans"))
        .withColumnRenamed("id", "doc_id")
        .drop("version")
    )
