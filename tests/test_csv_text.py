"""The splittable CSV reader against Python's own, and roles found from text."""

import csv
import io
import random

import pyarrow as pa
import pytest

from cohortlens.plans.any_table import profile_csv, read_labelled_csv
from cohortlens.sources import csv_text
from cohortlens.sources.csv_text import read_csv_text

R = random.Random(6)


def written(rows):
    out = io.StringIO()
    csv.writer(out, lineterminator="\n").writerows(rows)
    return out.getvalue()


@pytest.fixture
def small_blocks(spark):
    keys = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_records_survive_any_split(spark, tmp_path, small_blocks):
    """Made-up fields with quotes, commas and line breaks, some longer than several blocks."""
    odd = ['a "b"', "x,y", "\n\n", ' " ', "é\r\nü", "", " pad ", '"', "\n" * 2000 + '"', "z" * 3000]
    rows = [[str(i), R.choice(odd), R.choice(odd[:8])] for i in range(300)]
    for part in range(2):
        (tmp_path / f"{part}.csv").write_bytes(written([["id", "a b", "a b"], *rows[part::2]]).encode())
    df = read_csv_text(spark, str(tmp_path), [""])
    assert df.rdd.getNumPartitions() > 5
    assert df.columns == ["id", "a b", "a b.1"]
    assert {r[0]: tuple(r)[1:] for r in df.collect()} == {r[0]: (r[1] or None, r[2] or None) for r in rows}


def test_missing_labels_and_long_records_are_errors(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,y\n1,0\n\n2\n")
    assert read_csv_text(spark, str(tmp_path / "t.csv"), [""]).collect() == [("1", "0"), ("2", None)]
    with pytest.raises(ValueError, match="label column 'z' not found"):
        read_labelled_csv(spark, str(tmp_path / "t.csv"), "z")
    (tmp_path / "u.csv").write_text("a,y\n1,0,3\n")
    with pytest.raises(Exception, match="more than 2 fields"):
        read_csv_text(spark, str(tmp_path / "u.csv"), [""]).collect()


@pytest.mark.parametrize("odd", ["", "short\n", '"a\rb",1,2\n'])
def test_records_are_split_many_at_a_time(odd):
    """Made-up records, also beside one that has fewer fields or a carriage return."""
    text = odd + "".join(f'{i},"a ""{i}""\n\nb",\n\n' for i in range(3000))
    lines = text.split("\n")[:-1]
    batch = pa.RecordBatch.from_arrays([pa.array(["f"] * len(lines)), pa.array([0] * len(lines), pa.int64()), pa.array([False] * len(lines)), pa.array(lines)], ["file", "block", "quoted", "value"])
    (found,) = csv_text._split(iter([batch]), whole=True)
    assert found["fields"].to_pylist() == [r for r in csv.reader(io.StringIO(text, newline="")) if r]


def test_a_profile_splits_its_file_once(spark, tmp_path, monkeypatch):
    """Counts and types are taken from the text columns that were written first."""
    (tmp_path / "t.csv").write_text("a,b,y\n1,5,0\n2,6,1\nx,7,1\n")
    calls, read = [], csv_text.csv_records
    monkeypatch.setattr(csv_text, "csv_records", lambda *a: calls.append(a) or read(*a))
    profile_csv(spark, str(tmp_path / "t.csv"), "y", str(tmp_path / "out"))
    assert len(calls) == 1
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "out/text")).collect())) == [("1", "5", "0"), ("2", "6", "1"), ("x", "7", "1")]
