"""CSV files of any size as text columns, many tasks to a file.

A line break inside quotes doesn't end a record, so a task that starts in the middle of
a file can't tell by itself where records begin. One pass counts the quotes of every
block; with an odd number of quotes before it, a block starts inside a quoted field. The
second pass then splits blocks into records, many at a time. A pass beside it takes the
pieces of records that cross blocks, at most one for each block, and puts them together.
"""

from __future__ import annotations

import csv
import sys
from codecs import BOM_UTF8
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as pa_csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: A whole record, and the pieces of one: its start, a block all of whose lines lie within it, its end.
WHOLE, START, MIDDLE, END = range(4)
RECORDS = "file string, block long, at long, kind int, fields array<string>"


def _fields(records: list[str]) -> list[list[str]]:
    """The fields of each record; an empty line has none."""
    csv.field_size_limit(sys.maxsize)
    return list(csv.reader(records))


def _rows(file: str, block: int, at: list[int], kind: list[int], fields: pa.Array | list[list[str]]) -> pa.RecordBatch:
    fields = fields if isinstance(fields, pa.Array) else pa.array(fields, pa.list_(pa.string()))
    columns = [pa.array([file] * len(at)), pa.array([block] * len(at), pa.int64()), pa.array(at, pa.int64()), pa.array(kind, pa.int32()), fields]
    return pa.RecordBatch.from_arrays(columns, ["file", "block", "at", "kind", "fields"])


def _table_fields(text: pa.Buffer, records: int, width: int) -> pa.Array | None:
    """The fields of records that all have ``width`` of them, read column by column; else None.

    Carriage returns end a record for this reader, so text with any is not for it.
    """
    if b"\r" in memoryview(text).tobytes() or text.slice(0, len(BOM_UTF8)).to_pybytes() == BOM_UTF8:
        return None
    names = [str(i) for i in range(width)]
    try:
        table = pa_csv.read_csv(
            pa.BufferReader(text),
            pa_csv.ReadOptions(use_threads=False, block_size=text.size + 1, column_names=names),
            pa_csv.ParseOptions(newlines_in_values=True),
            pa_csv.ConvertOptions(column_types=dict.fromkeys(names, pa.string())),
        )
    except pa.ArrowInvalid:
        return None
    if table.num_rows != records:
        return None
    cells = pa.concat_arrays([chunk for column in table.columns for chunk in column.chunks])
    by_record = np.arange(width * records).reshape(width, records).T.ravel()
    return pa.ListArray.from_arrays(pa.array(np.arange(0, width * records + 1, width), pa.int32()), cells.take(pa.array(by_record)))


def _text(lines: pa.Array) -> pa.StringScalar:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(lines)], pa.int32()), lines), "\n")[0]


def _parsed(file: str, block: int, n: int, lines: pa.Array, ends: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Whole records, the first of them the block's ``n``-th; ``ends`` has the last line of each."""
    starts = np.concatenate([[0], ends[:-1] + 1])
    given = np.flatnonzero((starts != ends) | (pc.binary_length(lines).to_numpy()[ends] > 0))
    if not len(given):
        return
    first = _text(lines[starts[given[0]] : ends[given[0]] + 1]).as_py()
    fields = _table_fields(_text(lines).as_buffer(), len(given), len(_fields([first])[0]))
    if fields is None:
        fields = _fields([_text(lines[a : b + 1]).as_py() for a, b in zip(starts[given], ends[given])])
    yield _rows(file, block, (given + n).tolist(), [WHOLE] * len(given), fields)


def _split(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    """The records that lie within a block, or the pieces of the others, from lines in file order:
    file, block, whether it starts inside quotes, line."""
    where, open_, inside, waiting, n = None, False, False, [], 0

    def rest() -> Iterator[pa.RecordBatch]:
        if waiting and not whole:
            yield _rows(*where, [n], [MIDDLE if open_ else START], [[_text(pa.concat_arrays(waiting)).as_py()]])

    for batch in batches:
        file, block, quoted, line = batch.columns
        names, blocks = file.dictionary_encode().indices.to_numpy(), block.to_numpy()
        edges = [0, *(np.flatnonzero((np.diff(names) != 0) | (np.diff(blocks) != 0)) + 1).tolist(), len(line)]
        for start, stop in zip(edges, edges[1:]):
            if start == stop:
                continue
            here, lines = (file[start].as_py(), block[start].as_py()), line[start:stop]
            if here != where:
                yield from rest()
                where, open_, inside, waiting, n = here, quoted[start].as_py(), quoted[start].as_py(), [], 0
            odd = (np.cumsum(pc.count_substring(lines, '"').to_numpy()) + inside) % 2 == 1
            inside, ends = bool(odd[-1]), np.flatnonzero(~odd)
            if not len(ends):
                waiting.append(lines)
                continue
            before = sum(map(len, waiting))
            done, waiting = pa.concat_arrays([*waiting, lines[: ends[-1] + 1]]), [lines[ends[-1] + 1 :]] if ends[-1] + 1 < len(lines) else []
            ends = ends + before
            if open_:
                if not whole:
                    yield _rows(*where, [n], [END], [[_text(done[: ends[0] + 1]).as_py()]])
                done, ends, open_, n = done[ends[0] + 1 :], ends[1:] - ends[0] - 1, False, n + 1
            if whole and len(ends):
                yield from _parsed(*where, n, done, ends)
            n += len(ends)
    yield from rest()


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """file, header (whether it is the file's first record) and fields of every record below ``path``.

    Fields are separated by commas and may be quoted, with quotes inside doubled. Their text
    is kept as it is, line breaks included. Empty lines count for nothing.
    """
    lines = spark.read.text(path, lineSep="\n").select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counted = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
    starts = counted.select("file", "block", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("quoted"))
    # one row per block, so the lines stay where they are and in their order
    placed = lines.join(F.broadcast(starts), ["file", "block"]).select("file", "block", "quoted", "value")
    found = placed.mapInArrow(lambda batches: _split(batches, whole=True), RECORDS)

    order = Window.partitionBy("file").orderBy("block", "at")
    record = F.sum(F.when(F.col("kind") == START, 1).otherwise(0)).over(order)
    pieces = placed.mapInArrow(lambda batches: _split(batches, whole=False), RECORDS).withColumn("record", record)
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "at", "fields"))), lambda p: p["fields"][0]), "\n")
    crossing = pieces.groupBy("file", "record").agg(F.min("block").alias("block"), F.min_by("at", "block").alias("at"), joined.alias("text"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block, at, text in zip(*(c.to_pylist() for c in batch.columns)):
                yield _rows(file, block, [at], [WHOLE], _fields([text]))

    every = found.union(crossing.select("file", "block", "at", "text").mapInArrow(parse, RECORDS))
    return every.where(F.size("fields") > 0).select("file", ((F.col("block") == 0) & (F.col("at") == 0)).alias("header"), "fields")


def present(text: Column, missing: list[str]) -> Column:
    """The text, or null if it is one of the tokens for a missing value."""
    return F.when(~text.isin(missing), text)


def column_names(spark: SparkSession, path: str) -> list[str]:
    """The header of a file, or of one of the files of a folder; names that repeat get a number."""
    first = spark.read.option("multiLine", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).csv(path).first()
    if first is None:
        raise ValueError(f"{path} has no header")
    names: list[str] = []
    for name in ["" if n is None else n for n in first]:
        again = sum(n == name for n in first[: len(names)])
        names.append(f"{name}.{again}" if again else name)
    return names


def read_csv_text(spark: SparkSession, path: str, missing: list[str]) -> DataFrame:
    """The columns of a headered CSV file, or a folder of files with one header, as text.

    Values in ``missing`` become null, as do fields that a short record lacks. A record with
    more fields than the header is an error.
    """
    names = column_names(spark, path)
    too_long = F.raise_error(F.lit(f"a record of {path} has more than {len(names)} fields")).cast("array<string>")
    # one loop over a record's fields, as an expression for each column is too large a method for the JVM to compile
    given = F.transform("fields", lambda text: present(text, missing))
    rows = csv_records(spark, path).where("not header").select(F.when(F.size("fields") <= len(names), given).otherwise(too_long).alias("fields"))
    return rows.select(*[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(names)])
