"""Loading tables from INSERT-statement dumps."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from storehouse import schemas
from storehouse.schemas import TableSpec, _spec
from storehouse.session import warehouse_dir
from storehouse.sinks.publish import publish_table
from storehouse.sinks.staging import Staging
from storehouse.sources.insert_dump import parse_dump_lines, split_parsed

log = logging.getLogger("storehouse")

QUARANTINE_COLUMNS = [("file", schemas.STRING), ("line_number", schemas.BIGINT),
                      ("line", schemas.STRING), ("reason", schemas.STRING)]


def ingest_insert_dump(spark: SparkSession, dump_path: str, spec: TableSpec = schemas.CUSTOMERS,
                       warehouse_root: str | None = None) -> DataFrame:
    """Parse a dump of ``spec``'s table, publish the typed rows and the quarantine.

    The typed table is published as ``ingested_<table>`` and the lines that do
    not parse, with file, line number and reason, as ``quarantine_dump_<table>``.
    Returns the typed rows.
    """
    warehouse = warehouse_dir(spark, warehouse_root)
    with Staging(spark) as staging:
        # Parsed once and staged, so both outputs read the same parse.
        parsed = staging.stage(parse_dump_lines(spark, dump_path, spec), f"dump_{spec.name}")
        rows, rejects = split_parsed(parsed, spec)
        bad = publish_table(rejects, warehouse,
                            _spec(f"quarantine_dump_{spec.name}", QUARANTINE_COLUMNS, key=()))
        good = publish_table(rows.select(*spec.column_names), warehouse,
                             _spec(f"ingested_{spec.name}", spec.columns, spec.key),
                             check_key=True)
    log.info("%s dump: %d rows typed, %d lines quarantined", spec.name, good.row_count,
             bad.row_count)
    return good.rows
