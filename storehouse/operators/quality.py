"""Data-quality building blocks: rule tagging, width checks, profiling.

Rules are evaluated row by row into an array of failure reasons, so a table is
scanned once however many rules it has; ``explode`` then yields one row per
failed rule, and rows with an empty array are the accepted ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASONS = "__reasons"


def tag_failures(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``__reasons``: the names of the rules whose condition is true for the row."""
    tagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return df.withColumn(REASONS, F.filter(tagged, lambda r: r.isNotNull()))


def accepted(tagged: DataFrame) -> DataFrame:
    """Rows that failed no rule, without the reasons column."""
    return tagged.where(F.size(REASONS) == 0).drop(REASONS)


def failures(tagged: DataFrame, key: str = "id", reason_col: str = "reason") -> DataFrame:
    """One row per (key, failed rule)."""
    return tagged.select(key, F.explode(REASONS).alias(reason_col))


def known_flag(df: DataFrame, column: str, parent: DataFrame, flag: str,
               parent_key: str = "id") -> DataFrame:
    """Add boolean ``flag``: whether ``column`` names an existing parent key.

    The parent keys are de-duplicated first, so the join cannot multiply rows.
    NULL keys never match.
    """
    keys = parent.select(F.col(parent_key).alias(f"__{flag}_key")).where(
        F.col(f"__{flag}_key").isNotNull()).distinct().withColumn(flag, F.lit(True))
    joined = df.join(keys, F.col(column) == F.col(f"__{flag}_key"), "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop(f"__{flag}_key")


def width_violations(df: DataFrame, widths: Mapping[str, int], key: str = "id") -> DataFrame:
    """One row per (row, column) whose non-NULL text is longer than its declared width.

    Lengths count characters (code points), white space included.  All columns
    are checked in one pass.
    """
    checks = F.array(*[
        F.struct(F.lit(name).alias("failed_column"),
                 F.length(F.col(name)).alias("length"),
                 F.lit(width).alias("width"))
        for name, width in widths.items()
    ])
    over = F.filter(checks, lambda c: c["length"] > c["width"])
    return df.select(key, F.explode(over).alias("v")).select(
        key, F.col("v.failed_column").alias("failed_column"),
        F.col("v.length").cast("int").alias("length"))


def width_failures_column(widths: Mapping[str, int]) -> Column:
    """Array of the columns whose non-NULL text is over its width (for filtering)."""
    return F.filter(
        F.array(*[F.when(F.length(F.col(n)) > w, F.lit(n)) for n, w in widths.items()]),
        lambda r: r.isNotNull())


def profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every column of one table.

    One aggregation: Spark rewrites the per-column distinct counts into a
    single expand-and-aggregate, with partial aggregation before the shuffle.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"__n{i}"))
        aggs.append(F.countDistinct(F.col(c)).alias(f"__d{i}"))
    summary = df.agg(*aggs)
    per_column = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"__n{i}").alias("null_count"),
                 F.col(f"__d{i}").alias("distinct_count"))
        for i, c in enumerate(cols)
    ])
    exploded = summary.select(F.col("__rows").alias("row_count"), F.explode(per_column).alias("p"))
    return exploded.select(
        F.lit(table).alias("table"),
        F.col("p.column").alias("column"),
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("p.null_count").cast("bigint").alias("null_count"),
        F.col("p.distinct_count").cast("bigint").alias("distinct_count"),
    )


def normalized_email(c: str = "email") -> Column:
    """E-mail without outer white space (any Unicode space), lower-cased."""
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def conform_types(df: DataFrame, spec, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Cast ``df`` to ``spec``'s declared types; return ``(rows, rejects)``.

    A value is rejected when it is not NULL but does not survive the cast to its
    declared type (overflow, bad text), or when text is longer than its declared
    width.  ``rejects`` has one row per (key, failed column).  ``rows`` holds the
    rows without any failure, cast to the declared types.
    """
    from pyspark.sql.types import StringType

    casts, rules = [], []
    for name, dtype in spec.columns:
        cast = F.col(name).try_cast(dtype)
        casts.append(cast.alias(name))
        failed = F.col(name).isNotNull() & cast.isNull()
        width = spec.widths.get(name)
        if width is not None and isinstance(dtype, StringType):
            failed = failed | (F.length(F.col(name).cast("string")) > width)
        rules.append((name, failed))
    tagged = tag_failures(df, rules)
    rows = tagged.where(F.size(REASONS) == 0).select(*casts)
    rejects = tagged.select(key, F.explode(REASONS).alias("failed_column"))
    return rows, rejects
