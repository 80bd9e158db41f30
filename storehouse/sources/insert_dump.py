"""Typed tables from text dumps of single-row ``INSERT`` statements.

A dump line looks like::

    INSERT INTO customers (id, name, age) VALUES (7, 'O''Brien, Ann', NULL);

Numbers are written plainly, strings in single quotes with inner quotes
doubled, and missing values as the bare word ``NULL`` (a quoted ``'NULL'`` is
the four-letter string).  Values are matched to the listed column names, so the
column order of a statement may differ from the table's.

The dump is read with ``spark.read.text`` and parsed with regular expressions
in built-in column functions, so files split across tasks like any text
input.  Line numbers are recovered per file from the scan order: the text
source reads each file's splits in offset order, and the number of lines of a
file in earlier partitions gives each partition its first line number (one
row per file and partition, a small table).  Lines that do not parse go to a
quarantine with their file, line number and reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storehouse.schemas import TableSpec

# INSERT INTO <table> (<columns>) VALUES (<values>);  groups: table, columns, values
STATEMENT = (r"(?is)^\s*INSERT\s+INTO\s+([A-Za-z_][A-Za-z0-9_.]*)\s*\(([^)]*)\)"
             r"\s*VALUES\s*\((.*)\)\s*;?\s*$")
# Possessive repeats: a text of any length is read without going back or deeper.
TOKEN = r"'[^']*+(?:''[^']*+)*+'|(?i:NULL)|[-+]?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
TOKEN_LIST = r"^\s*X(\s*,\s*X)*\s*$"
REJECT_SCHEMA = "file string, line_number bigint, line string, reason string"


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as ``(file, line_number, line)``, from 1 per file."""
    raw = spark.read.text(path).select(
        F.input_file_name().alias("file"), F.col("value").alias("line"),
        F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__mid"))
    counts = raw.groupBy("file", "__pid").agg(F.count(F.lit(1)).alias("__n"),
                                              F.min("__mid").alias("__first"))
    earlier = Window.partitionBy("file").orderBy("__pid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(
        F.col("file").alias("__file"), F.col("__pid").alias("__opid"),
        (F.sum("__n").over(earlier) - F.col("__n")).alias("__before"), "__first")
    joined = raw.join(offsets, (F.col("file") == F.col("__file"))
                      & (F.col("__pid") == F.col("__opid")), "inner")
    # A partition may hold several small files; places count from the file's first line in it.
    position = F.col("__mid") - F.col("__first")
    return joined.select("file", (F.col("__before") + position + 1).alias("line_number"), "line")


def _decode(tok: str, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, ok) for the token in column ``tok`` against a declared type."""
    token = F.col(tok)
    is_null = token.isNull() | (F.upper(token) == "NULL")
    is_text = token.startswith("'")
    text = F.regexp_replace(F.substring(token, F.lit(2), F.length(token) - 2), "''", "'")
    if isinstance(dtype, T.StringType):
        value = F.when(is_null, F.lit(None).cast(dtype)).when(is_text, text)
        ok = is_null | is_text
    else:
        number = token.try_cast(dtype)
        value = F.when(is_null, F.lit(None).cast(dtype)).when(~is_text, number)
        ok = is_null | (~is_text & number.isNotNull())
    return value, ok


def parse_insert_dump(spark: SparkSession, path: str, spec: TableSpec,
                      table_name: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse the dump at ``path`` into ``(rows, rejects)``.

    ``rows`` has the spec's columns and types plus ``line_number``; ``rejects``
    has ``(file, line_number, line, reason)`` for every non-blank line that is
    not a well-formed INSERT into ``table_name`` (default: the spec's name) with
    one value of the right type per listed, known column.
    """
    return split_parsed(parse_dump_lines(spark, path, spec, table_name), spec)


def split_parsed(parsed: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)`` of the output of ``parse_dump_lines``."""
    rows = parsed.where(F.col("reason").isNull()).select(*spec.column_names, "line_number")
    rejects = parsed.where(F.col("reason").isNotNull()).select(
        "file", "line_number", "line", "reason")
    return rows, rejects


def parse_dump_lines(spark: SparkSession, path: str, spec: TableSpec,
                     table_name: str | None = None) -> DataFrame:
    """Every non-blank dump line with its typed values and ``reason`` (NULL if it parsed)."""
    target = (table_name or spec.name).lower()
    lines = numbered_lines(spark, path).where(F.trim("line") != "")
    parts = lines.select(
        "file", "line_number", "line",
        F.regexp_extract("line", STATEMENT, 1).alias("__table"),
        F.regexp_extract("line", STATEMENT, 2).alias("__columns"),
        F.regexp_extract("line", STATEMENT, 3).alias("__values"),
        F.col("line").rlike(STATEMENT).alias("__statement"))
    names = F.transform(F.split(F.trim("__columns"), r"\s*,\s*"), lambda n: F.lower(n))
    tokens = F.regexp_extract_all("__values", F.lit(TOKEN), 0)
    tokenized = F.regexp_replace("__values", TOKEN, "X").rlike(TOKEN_LIST)
    parsed = parts.select(
        "file", "line_number", "line", "__statement", "__table",
        names.alias("__names"), tokens.alias("__tokens"), tokenized.alias("__tokenized"))
    declared = [c.lower() for c in spec.column_names]
    unknown = F.filter("__names", lambda n: ~n.isin(*declared))
    structural = (
        F.when(~F.col("__statement"), F.lit("not an INSERT statement"))
        .when(F.lower("__table") != target, F.concat(F.lit("table is not "), F.lit(target)))
        .when(~F.col("__tokenized"), F.lit("values do not parse"))
        .when(F.size("__names") != F.size("__tokens"),
              F.lit("value count does not match column count"))
        .when(F.size(unknown) > 0,
              F.concat(F.lit("unknown column "), F.try_element_at(unknown, F.lit(1))))
        .when(F.size(F.array_distinct("__names")) != F.size("__names"),
              F.lit("repeated column")))
    checked = parsed.select("file", "line_number", "line", "__names", "__tokens",
                            structural.alias("__reason"))
    valued = checked.select(
        "file", "line_number", "line", "__reason",
        F.when(F.col("__reason").isNull(), F.map_from_arrays("__names", "__tokens"))
        .alias("__map"))
    # Flat projections, each reading the previous one's columns: tokens, then
    # typed values with their checks, then the first failing column.  Every
    # regular expression above is evaluated once per line.
    toks = valued.select(
        "file", "line_number", "line", "__reason",
        *[F.try_element_at("__map", F.lit(name.lower())).alias(f"__tok{i}")
          for i, (name, _) in enumerate(spec.columns)])
    decoded = [(_decode(f"__tok{i}", dtype), name) for i, (name, dtype) in enumerate(spec.columns)]
    typed = toks.select(
        "file", "line_number", "line", "__reason",
        *[value.alias(name) for (value, _), name in decoded],
        *[ok.alias(f"__ok{i}") for i, ((_, ok), _) in enumerate(decoded)])
    bad_value = F.coalesce(*[
        F.when(~F.col(f"__ok{i}"), F.lit(f"bad value for column {name}"))
        for i, (name, _) in enumerate(spec.columns)])
    return typed.select("file", "line_number", "line", *spec.column_names,
                        F.coalesce(F.col("__reason"), bad_value).alias("reason"))
