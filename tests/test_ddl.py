"""Creating the typed source and warehouse tables."""

from __future__ import annotations

from storehouse import schemas
from storehouse.plans.ddl import create_warehouse_schema
from storehouse.sinks.publish import current_version, read_table


def test_creates_every_declared_table_once(spark, odd, warehouse):
    catalog = create_warehouse_schema(spark, odd, warehouse).collect()
    expected = sum(len(s.columns) for s in schemas.SOURCES.values()) + sum(
        len(s.columns) for s in schemas.WAREHOUSE.values())
    assert len(catalog) == expected
    versions = {t: current_version(spark, warehouse, t) for t in schemas.WAREHOUSE}
    assert all(versions.values())
    for spec in schemas.WAREHOUSE.values():
        table = read_table(spark, warehouse, spec)
        assert [(f.name, f.dataType) for f in table.schema.fields] == list(spec.columns)
        assert table.count() == 0
    for row in catalog:
        if row["layer"] == "source":
            assert row["extract_type"] == row["data_type"], row
        spec = (schemas.SOURCES if row["layer"] == "source" else schemas.WAREHOUSE)[row["table"]]
        assert row["max_length"] == spec.widths.get(row["column"])
        assert row["is_key"] == (row["column"] in spec.key)
    create_warehouse_schema(spark, odd, warehouse).count()
    assert {t: current_version(spark, warehouse, t) for t in schemas.WAREHOUSE} == versions
