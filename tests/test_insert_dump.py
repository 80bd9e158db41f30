"""Parsing INSERT-statement dumps: quoting, NULLs, column order, line numbers, quarantine."""

from __future__ import annotations

from storehouse.schemas import CUSTOMERS
from storehouse.sources.insert_dump import parse_insert_dump

# Made-up dump lines for this test; the people and addresses are invented.
DUMP = """INSERT INTO customers (id, name, email, gender, age, city, country) VALUES (1, 'Ann O''Brien', 'ann@example.test', 'F', 34, 'Cork', 'Ireland');
INSERT INTO customers (id, name, email, gender, age, city, country) VALUES (2, 'Smith, John (Jr.)', NULL, 'M', NULL, '  Lima ', 'Perú');
INSERT INTO customers (country, id, name, email, gender, age, city) VALUES ('Côte d''Ivoire', 3, 'NULL', 'x@example.test', 'Other', 150, 'Abidjan');

INSERT INTO customers (id, name) VALUES (4, 'missing quote);
INSERT INTO customers (id, name, age) VALUES (5, 'Too many', 1, 2);
INSERT INTO customers (id, age) VALUES (6, 'old');
INSERT INTO suppliers (id, name) VALUES (7, 'Wrong table');
INSERT INTO customers (id, nickname) VALUES (8, 'Unknown column');
DELETE FROM customers;
INSERT INTO customers (id, name, email, gender, age, city, country) VALUES (9, '', '', '', 0, '', '')"""


def test_dump_parses_values_and_quarantines_bad_lines(spark, tmp_path):
    path = tmp_path / "customers.sql"
    path.write_text(DUMP, encoding="utf-8")
    rows, rejects = parse_insert_dump(spark, str(path), CUSTOMERS)
    got = {r["id"]: r.asDict() for r in rows.collect()}
    assert sorted(got) == [1, 2, 3, 9]
    assert got[1]["name"] == "Ann O'Brien" and got[1]["age"] == 34
    assert got[2]["name"] == "Smith, John (Jr.)" and got[2]["email"] is None
    assert got[2]["age"] is None and got[2]["city"] == "  Lima " and got[2]["country"] == "Perú"
    assert got[3]["name"] == "NULL" and got[3]["country"] == "Côte d'Ivoire"
    assert got[9]["name"] == "" and got[9]["line_number"] == 11
    assert [got[i]["line_number"] for i in (1, 2, 3)] == [1, 2, 3]
    reasons = {r["line_number"]: r["reason"] for r in rejects.collect()}
    assert reasons == {
        5: "values do not parse",
        6: "value count does not match column count",
        7: "bad value for column age",
        8: "table is not customers",
        9: "unknown column nickname",
        10: "not an INSERT statement",
    }


def test_line_numbers_follow_each_file(spark, tmp_path):
    folder = tmp_path / "dump"
    folder.mkdir()
    for part in range(3):
        lines = [f"INSERT INTO customers (id, name) VALUES ({part * 1000 + i}, 'n{i}');"
                 for i in range(500)]
        (folder / f"part-{part}.sql").write_text("\n".join(lines), encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows, rejects = parse_insert_dump(spark, str(folder), CUSTOMERS)
        got = rows.select("id", "line_number").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rejects.count() == 0
    assert all(r["line_number"] == r["id"] % 1000 + 1 for r in got)
    assert len(got) == 1500


def test_line_numbers_of_many_small_files(spark, tmp_path):
    for part in range(30):
        (tmp_path / f"part-{part}.sql").write_text("\n".join(
            f"INSERT INTO customers (id, name) VALUES ({part * 10 + i}, 'n');" for i in range(3)))
    rows, _ = parse_insert_dump(spark, str(tmp_path), CUSTOMERS)
    assert {r.id: r.line_number for r in rows.collect()} == {
        part * 10 + i: i + 1 for part in range(30) for i in range(3)}


def test_long_text_parses(spark, tmp_path):
    name = "it''s long " * 10_000
    (tmp_path / "long.sql").write_text(f"INSERT INTO customers (id, name) VALUES (1, '{name}');")
    rows, _ = parse_insert_dump(spark, str(tmp_path), CUSTOMERS)
    assert rows.first().name == name.replace("''", "'")
