"""Removal of lines that many documents share, by range-partitioned hashes.

Lines are hashed once, and the hashes written down with their places. These rows are
range-partitioned by hash and document, so even a line that most documents
hold is spread over several tasks, and sorted within them; each task streams its
rows once and reports, for each line, how many documents hold it and the last of
them. Documents then get a compressed bitmap of the lines they keep instead of new
text, and the bitmaps are joined to the texts.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.common import BLANKS, saved, table

#: A-Z to a-z and nothing else, as lines are compared.
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def line_keys(text: str | None, least_chars: int) -> list[tuple[int, bytes]]:
    """(line number, 16-byte hash) of the lines long enough to count; null is one empty line."""
    found = []
    for n, line in enumerate((text or "").split("\n")):
        if len(line) >= least_chars and len(key := line.strip(BLANKS)) >= least_chars:
            found.append((n, xxhash.xxh3_128_digest(key.translate(LOWER).encode())))
    return found


def _halves(hashes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(b"".join(hashes), dtype=">i8").astype("i8").reshape(-1, 2)
    return both[:, 0], both[:, 1]


def line_places(docs: DataFrame, id_col: str, text_col: str, least_chars: int) -> DataFrame:
    """Every line long enough to count: hash halves a and b, id, version (hash of the text), n_lines, line (from 0)."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions, sizes, lines, hashes = [], [], [], [], []
            for i, version, text in zip(*(c.to_pylist() for c in batch.columns)):
                if found := line_keys(text, least_chars):
                    n = text.count("\n") + 1
                    ids += [i] * len(found)
                    versions += [version] * len(found)
                    sizes += [n] * len(found)
                    lines += [at for at, _ in found]
                    hashes += [h for _, h in found]
            a, b = _halves(hashes)
            numbers = [pa.array(a), pa.array(b), *(pa.array(x, pa.int64()) for x in (ids, versions, sizes, lines))]
            yield pa.RecordBatch.from_arrays(numbers, ["a", "b", "id", "version", "n_lines", "line"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    return rows.mapInArrow(places, "a long, b long, id long, version long, n_lines long, line long")


def shared_lines(places: DataFrame, least_docs: int) -> DataFrame:
    """Lines held by at least ``least_docs`` ids: hash halves a and b, keeper (largest id)."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per line of sorted rows: its documents and the last of them."""
        last = None  # the run still open at the end of a batch: a, b, docs, keeper
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b, i = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            same_line = (a[1:] == a[:-1]) & (b[1:] == b[:-1])
            new_doc = np.concatenate([[True], ~same_line | (i[1:] != i[:-1])])
            starts = np.concatenate([[0], np.flatnonzero(~same_line) + 1])
            count = np.add.reduceat(new_doc.astype("i8"), starts)
            keeper = np.maximum.reduceat(i, starts)
            a, b = a[starts], b[starts]
            if last and (last[0], last[1]) == (a[0], b[0]):
                count[0] += last[2] - (i[0] == last[3])
                keeper[0] = max(keeper[0], last[3])
            elif last:
                yield _run_batch([[x] for x in last])
            last = (a[-1], b[-1], count[-1], keeper[-1])
            yield _run_batch([a[:-1], b[:-1], count[:-1], keeper[:-1]])
        if last:
            yield _run_batch([[x] for x in last])

    lines = places.select("a", "b", "id").repartitionByRange("a", "b", "id").sortWithinPartitions("a", "b", "id")
    found = lines.mapInArrow(runs, "a long, b long, docs long, keeper long")
    return found.groupBy("a", "b").agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper")).where(F.col("docs") >= least_docs).drop("docs")


def _run_batch(columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.asarray(c, dtype="i8")) for c in columns], ["a", "b", "docs", "keeper"])


def _bitmap(n: int, dropped: list[int]) -> bytes:
    keep = np.ones(n, dtype=bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes())


def kept_lines(text: str | None, bitmap: bytes | None) -> str:
    """The text with the lines its bitmap drops taken out; no bitmap keeps all."""
    lines = (text or "").split("\n")
    if bitmap is None:
        return text or ""
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), dtype=np.uint8), count=len(lines))
    return "\n".join(line for line, k in zip(lines, keep) if k)


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 20, least_docs: int = 3) -> DataFrame:
    """id, version, keep (compressed bitmap, a bit per line), n_dropped of documents that lose lines.

    A line counts without blanks at its ends and with A-Z lower-cased. When at least
    ``least_docs`` documents hold it, all its occurrences go but those in the largest
    id. Rows that repeat an id count as one document, and all keep their lines if theirs is the
    largest id; ``version``, the text's xxhash64, tells their different texts apart.
    """
    found = saved(line_places(docs, id_col, text_col, least_chars), "line-places")
    shared = saved(shared_lines(found, least_docs), "shared-lines")
    dropped = found.join(shared, ["a", "b"]).where("id != keeper").groupBy("id", "version", "n_lines").agg(F.collect_set("line").alias("lines"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, lines = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            maps = pa.array([_bitmap(n, x) for n, x in zip(sizes, lines)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], maps, pa.array([len(x) for x in lines], pa.int64())], ["id", "version", "keep", "n_dropped"])

    return dropped.mapInArrow(pack, "id long, version long, keep binary, n_dropped long")


def drop_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's lines, how many go because other documents hold them, and a digest of the rest."""
    docs = table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    versions = docs.withColumn("version", F.xxhash64("text"))
    joined = versions.join(keep_bitmaps(docs, "id"), ["id", "version"], "left").select("id", "text", "keep", F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, maps, n = (c.to_pylist() for c in batch.columns)
            sizes = [(t or "").count("\n") + 1 for t in texts]
            shas = [hashlib.sha256(kept_lines(t, m).encode()).hexdigest() for t, m in zip(texts, maps)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(n, pa.int64()), pa.array(shas)], ["doc_id", "n_lines", "n_dropped", "kept_sha256"])

    return joined.mapInArrow(digests, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")
