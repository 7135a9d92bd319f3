"""Profile of any labelled CSV file from its path and the name of its label."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.numeric import DECIMAL_PATTERN
from cohortlens.operators import profile, stats
from cohortlens.operators.roles import Labelled, require_label
from cohortlens.sources import documents as D
from cohortlens.sources.csv_text import read_csv_text
from cohortlens.sources.tables import MISSING_TOKENS

SPACE = r"[ \t\n\x0B\f\r]*"
NUMBER_PATTERN = f"^{SPACE}{DECIMAL_PATTERN.strip('^$')}{SPACE}$"
INFINITY_PATTERN = f"(?i)^{SPACE}[+-]?inf(inity)?{SPACE}$"


def number(text: Column) -> Column:
    """Text read as a decimal number or infinity, white space around it ignored; else null."""
    sign = F.when(F.contains(text, F.lit("-")), float("-inf")).otherwise(float("inf"))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double")).when(text.rlike(INFINITY_PATTERN), sign)


@dataclass(frozen=True)
class TextTable:
    """A table of text columns and what they hold."""

    df: DataFrame
    label: str
    columns: DataFrame  # column_name, position, role, n, missing, zeros
    roles: dict[str, str]

    def view(self) -> Labelled:
        """The same table with numbers, flags and the label (0 or 1) as such."""
        typed = {
            "numeric": lambda c: c.try_cast("double"),
            "binary": lambda c: F.lower(c) == "true",
            "categorical": lambda c: c,
            "label": lambda c: F.when(c.isNull() | number(c).isin(0.0, 1.0), number(c)).otherwise(F.raise_error(F.lit(f"label {self.label} must be 0, 1 or missing"))).cast("int"),
        }
        df = self.df.select(*[typed[role](F.col(f"`{c}`")).alias(c) for c, role in self.roles.items()])
        numeric = [c for c, role in self.roles.items() if role == "numeric"]
        return Labelled(df, self.label, numeric, [c for c, role in self.roles.items() if role in ("binary", "categorical")])


def read_labelled_csv(spark: SparkSession, path: str, label: str, missing: list[str] = MISSING_TOKENS) -> TextTable:
    """A CSV file with the role of each column. A missing label column is an error."""
    return text_table(read_csv_text(spark, path, missing), label)


def text_table(df: DataFrame, label: str) -> TextTable:
    """Text columns with the role of each, found in one pass over all of them.

    A column is numeric if everything in it reads as a number (so also if it is empty), binary
    if everything is true or false, else categorical.
    """
    require_label(df, label)
    # cell by cell, so that the work for one column doesn't depend on how many there are
    cells = df.select(F.posexplode(F.array(*[F.col(f"`{c}`") for c in df.columns])).alias("at", "text")).select("at", "text", number(F.col("text")).alias("value"))
    counts = cells.groupBy("at").agg(
        F.count(F.lit(1)).alias("n"), F.count("text").alias("given"), F.count("value").alias("numbers"),
        F.count_if(F.lower("text").isin("true", "false")).alias("flags"), F.count_if(F.col("value") == 0).alias("zeros"),
    )
    found = {at: rest for at, *rest in counts.collect()}
    rows, roles = [], {}
    for i, name in enumerate(df.columns):
        n, given, numbers, flags, zeros = found.get(i, [0] * 5)
        role = "label" if name == label else "numeric" if numbers == given else "binary" if flags == given else "categorical"
        roles[name] = role
        rows.append((name, i + 1, role, n, n - given, zeros if role == "numeric" else None))
    columns = df.sparkSession.createDataFrame(rows, "column_name string, position int, role string, n bigint, missing bigint, zeros bigint")
    return TextTable(df, label, columns, roles)


def profile_csv(spark: SparkSession, path: str, label: str, out_dir: str) -> DataFrame:
    """column_name, position, role, n, missing and zeros of every column of a CSV file.

    The profile record (JSON), table one and the group tests (CSV) are written under ``out_dir``.
    """
    text = read_csv_text(spark, path, MISSING_TOKENS)
    require_label(text, label)
    # the file is split into fields once, and typed once, as the profile reads it several times
    table = text_table(spark.read.parquet(D.write_parquet(text, f"{out_dir}/text")), label)
    view = table.view()
    view = Labelled(spark.read.parquet(D.write_parquet(view.df, f"{out_dir}/typed")), view.label, view.numeric, view.other)
    binary, categorical = ([c for c in view.other if table.roles[c] == role] for role in ("binary", "categorical"))
    D.write_profile(profile.profile_summary(view), out_dir)
    parts = profile.describe_numeric(view), profile.describe_binary(view, binary), profile.describe_categorical(view, categorical)
    D.write_csv(profile.table_one(*parts), f"{out_dir}/table_one")
    D.write_csv(stats.group_tests(view), f"{out_dir}/group_tests")
    return table.columns
