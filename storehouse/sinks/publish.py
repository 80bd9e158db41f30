"""Atomic, versioned publishing of warehouse tables.

A table lives at ``<warehouse>/<table>/`` as a series of version folders
``v<nanoseconds>-<suffix>``.  A load writes a fresh version folder, reads it
back, runs the table's key checks on what was written and, only if they pass,
creates the ``_PUBLISHED`` marker inside it.  Readers take the newest marked
version.  So a table is replaced all at once or not at all: a failed write, a
refused check or a stop halfway leaves an unmarked folder that readers ignore,
and the previous version stays current.  Rerunning a load on the same input
publishes an identical version.

A load that changes little writes a *part* instead: a version folder whose marker
says how it changes the ones before it.  Readers take the newest full version and all
later parts.  Stored files are never touched, and a part counts all at once or not at all.

========================================  ==========================================
``_PUBLISHED``                            a full version
``_ADDED.<label>``                        more rows (``append_table``)
``_UPSERTED.<label>``                     rows that replace those of equal key (``upsert_part``)
``_REPLACED.<column>.<first>.<last>``     all rows of a range of dates (``replace_dates``)
========================================  ==========================================

A label names the work that made the part, for example a night's run.  Of parts with
one label the last counts, so work that is repeated after a failure counts once.

Old versions are kept; they serve as the table's history and are cleared by a
retention process of the storage owner, never by the loads themselves.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storehouse.operators.keys import check_foreign_key, check_primary_key
from storehouse.operators.merge import upsert
from storehouse.schemas import TableSpec, conform_to

log = logging.getLogger("storehouse")

MARKER = "_PUBLISHED"
ADDED, UPSERTED, REPLACED = "_ADDED", "_UPSERTED", "_REPLACED"
#: A table with more parts is written anew.
MOST_PARTS = 50


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


@dataclass(frozen=True)
class Version:
    """A published version folder and what its marker says."""

    path: str
    kind: str
    details: tuple[str, ...] = ()

    def covers(self, other: Version) -> bool:
        """Whether nothing of ``other``, written earlier, is left."""
        if self.kind != other.kind or not any(self.details):
            return False
        if self.kind == REPLACED:
            (column, first, last), (others, start, end) = self.details, other.details
            return column == others and first <= start and end <= last
        return self.details == other.details


def _versions(spark: SparkSession, table_dir: str) -> list[Version]:
    """Published versions of a table, oldest first."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        if not (status.isDirectory() and status.getPath().getName().startswith("v")):
            continue
        for file in fs.listStatus(status.getPath()):
            kind, *details = file.getPath().getName().split(".")
            if kind in (MARKER, ADDED, UPSERTED, REPLACED):
                found.append(Version(status.getPath().toString(), kind, tuple(details)))
    return sorted(found, key=lambda version: version.path.rsplit("/", 1)[-1])


def current_version(spark: SparkSession, warehouse: str, table: str) -> str | None:
    """Path of the newest full version, or None if never published."""
    published = [v.path for v in _versions(spark, f"{warehouse}/{table}") if v.kind == MARKER]
    return published[-1] if published else None


def table_parts(spark: SparkSession, warehouse: str, table: str) -> list[Version]:
    """The newest full version, if any, and the later parts that still count."""
    found = _versions(spark, f"{warehouse}/{table}")
    last_full = max((i for i, v in enumerate(found) if v.kind == MARKER), default=0)
    found = found[last_full:]
    return [v for i, v in enumerate(found) if not any(later.covers(v) for later in found[i + 1:])]


def has_part(spark: SparkSession, warehouse: str, table: str, label: str) -> bool:
    """Whether the work named ``label`` has added its rows to the table."""
    return any(v.kind == ADDED and v.details == (label,)
               for v in _versions(spark, f"{warehouse}/{table}"))


def read_table(spark: SparkSession, warehouse: str, spec: TableSpec, without: str = "") -> DataFrame:
    """The current published contents of a table; empty if never published.

    ``without`` names work whose part is left out, for work that may be repeated.
    """
    parts = [v for v in table_parts(spark, warehouse, spec.name) if not without or v.details != (without,)]
    if not parts:
        return spark.createDataFrame([], spec.schema)
    rows = None
    while parts:
        kind = parts[0].kind
        # Neighbours that change the table in the same way are read together.
        together = [parts.pop(0)]
        while parts and kind != REPLACED and (
                parts[0].kind == kind or (kind == MARKER and parts[0].kind == ADDED)):
            together.append(parts.pop(0))
        more = spark.read.schema(spec.schema).parquet(*[v.path for v in together])
        if kind == UPSERTED:
            more = _latest(more, spec.key)
            rows = upsert(rows, more, spec.key) if rows is not None else more
            continue
        if kind == REPLACED and rows is not None:
            column, first, last = together[0].details
            inside = F.col(column).between(F.lit(first).cast("date"), F.lit(last).cast("date"))
            rows = rows.where(F.col(column).isNull() | ~inside)
        rows = rows.unionByName(more) if rows is not None else more
    return rows


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of rows with equal keys the one in the newest version folder; folder names sort by age."""
    columns = rows.columns
    newest = (rows.select(*columns, F.col("_metadata.file_path").alias("__file")).groupBy(*keys)
              .agg(F.max_by(F.struct(*columns), "__file").alias("__row")))
    return newest.select("__row.*")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created (staging data), recursively."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def _mark_published(spark: SparkSession, version_path: str, *marker: str) -> None:
    fs, p = _fs(spark, version_path + "/" + ".".join(marker or (MARKER,)))
    fs.create(p, True).close()


def _write_version(df: DataFrame, warehouse: str, spec: TableSpec,
                   sort_within: tuple[str, ...] = ()) -> tuple[str, int, DataFrame]:
    """Write rows to a new version folder; its path, row count and stored rows."""
    version = f"{warehouse}/{spec.name}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    observation = Observation(f"rows_{uuid.uuid4().hex}")
    counted = conform_to(df, spec).observe(observation, F.count(F.lit(1)).alias("rows"))
    if sort_within:
        counted = counted.sortWithinPartitions(*sort_within)
    counted.write.mode("errorifexists").parquet(version)
    rows = df.sparkSession.read.schema(spec.schema).parquet(version)
    return version, int(observation.get["rows"]), rows


@dataclass
class PublishResult:
    table: str
    path: str
    row_count: int
    published: bool
    rows: DataFrame
    key_violations: DataFrame | None = None
    reference_violations: dict[str, DataFrame] = field(default_factory=dict)


def publish_table(
    df: DataFrame,
    warehouse: str,
    spec: TableSpec,
    check_key: bool = False,
    references: dict[str, tuple[str, DataFrame, str]] | None = None,
    sort_within: tuple[str, ...] = (),
) -> PublishResult:
    """Write ``df`` as a new version of ``spec.name`` and publish it if it passes.

    ``check_key`` refuses the version when the spec's key is NULL or repeated.
    ``references`` maps a label to ``(column, parent, parent_key)``; broken
    references are counted and returned but never block publishing.
    ``sort_within`` orders rows inside each written file (no shuffle), so the
    Parquet min/max statistics let filters on those columns skip row groups.
    """
    spark = df.sparkSession
    version, row_count, rows = _write_version(df, warehouse, spec, sort_within)

    key_violations = None
    ok = True
    if check_key:
        key_violations = check_primary_key(rows, list(spec.key), row_count)
        bad = key_violations.limit(1).count()
        if bad:
            ok = False
            log.warning("%s refused: key %s is NULL or repeated", spec.name, spec.key)

    broken: dict[str, DataFrame] = {}
    for label, (column, parent, parent_key) in (references or {}).items():
        broken[label] = check_foreign_key(rows, column, parent, parent_key)

    if ok:
        _mark_published(spark, version)
    log.info("%s: wrote %d rows to %s (published=%s)", spec.name, row_count, version, ok)
    return PublishResult(spec.name, version, row_count, ok, rows, key_violations, broken)


def append_table(df: DataFrame, warehouse: str, spec: TableSpec, check_key: bool = False,
                 label: str = "") -> PublishResult:
    """Add ``df`` to the published rows without touching them.

    Columns are matched by name, so ``df`` may list them in any order (missing
    ones are an error).  ``check_key`` refuses the new rows if a key among them is
    NULL, repeated or stored already; only stored keys that recur are compared.
    """
    spark = df.sparkSession
    stored = read_table(spark, warehouse, spec).select(*spec.key)
    version, row_count, rows = _write_version(df.select(*spec.column_names), warehouse, spec)
    violations = None
    if check_key:
        added = rows.select(*spec.key)
        violations = check_primary_key(
            added.unionByName(stored.join(added, list(spec.key), "left_semi")), list(spec.key))
        if violations.limit(1).count():
            log.warning("%s: new rows refused, key %s is NULL or repeated", spec.name, spec.key)
            return PublishResult(spec.name, version, row_count, False, rows, violations)
    _mark_published(spark, version, ADDED, label)
    return PublishResult(spec.name, version, row_count, True, rows, violations)


def upsert_part(df: DataFrame, warehouse: str, spec: TableSpec, label: str = "") -> PublishResult:
    """Store rows that replace those of equal key and add the others.

    ``df`` is unique on the key.  Only its own rows are written; readers merge them.
    """
    version, row_count, rows = _write_version(df, warehouse, spec)
    _mark_published(df.sparkSession, version, UPSERTED, label)
    return PublishResult(spec.name, version, row_count, True, rows)


def replace_dates(df: DataFrame, warehouse: str, spec: TableSpec, column: str, first: dt.date,
                  last: dt.date) -> PublishResult:
    """Replace all rows dated from ``first`` to ``last`` by ``df``, which has such rows only."""
    version, row_count, rows = _write_version(df, warehouse, spec, (column,))
    _mark_published(df.sparkSession, version, REPLACED, column, first.isoformat(), last.isoformat())
    return PublishResult(spec.name, version, row_count, True, rows)


def compact_table(spark: SparkSession, warehouse: str, spec: TableSpec, most_parts: int = MOST_PARTS,
                  sort_within: tuple[str, ...] = ()) -> None:
    """Write a table of more than ``most_parts`` parts as one full version."""
    if len(table_parts(spark, warehouse, spec.name)) > most_parts:
        publish_table(read_table(spark, warehouse, spec), warehouse, spec, sort_within=sort_within)
