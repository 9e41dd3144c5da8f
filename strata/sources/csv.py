"""Headed CSV landing files: exact reading with declared schemas and header checks.

Landing files quote with double quotes and double embedded quotes.  A field
left empty is null; a quoted empty field is an empty string.  Text is read
byte for byte: no trimming, line breaks inside quotes kept.  Values that do
not parse as their declared type fail the read instead of becoming null.
"""

from __future__ import annotations

import csv
import io
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.sources import fs

# Options for writing landing-format CSV (used when exporting tables).
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Options for reading.  Unquoted empty fields are mapped to a marker that
# never occurs in text and then to null, so a quoted empty field stays "".
CSV_READ_OPTIONS = {
    **CSV_WRITE_OPTIONS,
    "nullValue": "\u0000",
    "mode": "FAILFAST",
}


# Landing files whose first line is read at the same time.
HEADERS_AT_ONCE = 16


class HeaderMismatch(ValueError):
    """A landing file whose header does not match the schema it is read with."""


def read_csv(spark: SparkSession, paths: str | list[str], schema: StructType, multiline: bool = False,
             check_header: bool = True) -> DataFrame:
    """Read headed CSV files with an explicit schema.

    With ``check_header`` Spark compares each file's header with the schema
    (names and order) on the executors and fails on any difference, so a file
    with swapped columns is an error rather than silently swapped values.
    ``multiline`` allows quoted line breaks; it makes each file one split,
    so it is only used for feeds whose text can contain line breaks.
    """
    reader = spark.read.schema(schema).options(**CSV_READ_OPTIONS)
    reader = reader.option("enforceSchema", "false" if check_header else "true")
    reader = reader.option("multiLine", "true" if multiline else "false")
    return reader.csv(paths)


def read_csv_inferred(spark: SparkSession, paths: str | list[str], multiline: bool = False) -> DataFrame:
    """Read headed CSV files, inferring each column's type from the values.

    Inference is one extra pass over the files before the load itself, and
    looks at these files only.  Feeds use ``read_mixed_csv`` instead.
    """
    reader = spark.read.options(**{k: v for k, v in CSV_READ_OPTIONS.items() if k != "mode"})
    reader = reader.option("inferSchema", "true").option("multiLine", "true" if multiline else "false")
    return reader.csv(paths)


def parse_header(line: str) -> list[str]:
    """Column names of one CSV header line."""
    rows = list(csv.reader(io.StringIO(line)))
    return [c for c in rows[0]] if rows else []


def landing_files(spark: SparkSession, folder: str) -> list[fs.FileInfo]:
    """Data files of a landing folder (hidden and temporary files skipped)."""
    return [f for f in fs.data_files(spark, folder) if not f.name.endswith((".crc", ".tmp"))]


def files_by_header(spark: SparkSession, paths: list[str]) -> dict[tuple[str, ...], list[str]]:
    """Files grouped by their column names.  Only first lines are read, several at a time."""
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        lines = list(pool.map(lambda path: fs.read_first_line(spark, path), paths))
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, line in zip(paths, lines, strict=True):
        groups.setdefault(tuple(parse_header(line)), []).append(path)
    return groups


def read_mixed_csv(spark: SparkSession, paths: list[str], declared: StructType, known: list[str] | None = None,
                   multiline: bool = False) -> DataFrame:
    """Read headed CSV files of which newer ones may have more trailing columns.

    Every file is read with its own columns, and a column that it lacks is
    null.  Each header must begin with the ``declared`` columns, and the
    shorter ones must begin the longest, as must the ``known`` columns of
    earlier loads; otherwise ``HeaderMismatch`` is raised before any row is
    read.  Columns that are not declared come as the text in the file, so no
    later value can conflict with them (``value_kinds`` tells their type).
    """
    groups = files_by_header(spark, paths) if paths else {}
    longest = max([tuple(declared.names), tuple(known or ()), *groups], key=len)
    for header, files in groups.items():
        if header != longest[: len(header)] or len(header) < len(declared.names):
            raise HeaderMismatch(f"header {list(header)} of {files} does not fit {list(longest)}")
    schema = StructType(declared.fields + [StructField(name, StringType()) for name in longest[len(declared.names) :]])
    frames = [read_csv(spark, files, StructType(schema.fields[: len(header)]), multiline) for header, files in groups.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames, spark.createDataFrame([], schema))


def value_kind(text: Column) -> Column:
    """The narrowest type that keeps a value written as text: int, bigint, double or string.

    A whole number that double would round is ``exact``.  Leading zeros, signs
    of zero, blanks and anything else that a number would lose make a string.
    """
    digits = F.length(F.regexp_replace(F.regexp_replace(text, "[eE].*", ""), "[^0-9]", ""))
    whole = text.rlike("^(0|-?[1-9][0-9]{0,18})$")
    fraction = text.rlike(r"^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][-+]?[0-9]{1,3})?$")
    kept = (digits <= 15) | (text.try_cast("double").cast("string") == text)
    return F.when(text.isNull(), None).when(whole & text.try_cast("int").isNotNull(), "int").when(
        whole & text.try_cast("bigint").isNotNull(), F.when(digits <= 15, "bigint").otherwise("exact")).when(
        fraction & kept & ~text.rlike("^-?[0-9]+$") & ~text.rlike("^-0([.]0*)?$"), "double").otherwise("string")


def value_kinds(df: DataFrame, columns: list[str]) -> dict[str, set[str]]:
    """The kinds of value in each text column, gathered in one pass."""
    if not columns:
        return {}
    row = df.agg(*[F.collect_set(value_kind(F.col(c))).alias(c) for c in columns]).first()
    return {c: set(row[c]) for c in columns}


def type_for(kinds: set[str]) -> str:
    """The first of int, bigint, double and string that keeps values of all these kinds; string if there are none."""
    if not kinds or "string" in kinds or {"double", "exact"} <= kinds:
        return "string"
    return "double" if "double" in kinds else "int" if kinds == {"int"} else "bigint"
