"""Customers who registered more than once become one person."""

from __future__ import annotations

import pytest

from storehouse import schemas
from storehouse.plans import persons, reference_sql
from storehouse.sinks.publish import read_table
from tests.oracle import assert_same_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_persons_and_stored_tables(spark, oracle, data_dir, tmp_path, folder):
    root, warehouse = f"{data_dir}/{folder}", str(tmp_path / "w")

    def stored():
        tables = (persons.CUSTOMER_PERSON, schemas.DIM_CUSTOMER, schemas.FACT_SALES)
        return [sorted(spark_rows(read_table(spark, warehouse + "/persons", t))[1], key=repr) for t in tables]

    found = persons.unify_customers(spark, root, warehouse)
    assert_same_rows(spark_rows(found), oracle.rows(root, reference_sql("unify_customers")))
    once = stored()
    person_of, customers, sales = once
    assert {p for _, p in person_of} == {c[0] for c in customers} and len(customers) == found.count()
    person_of = dict(person_of)
    orders = oracle.rows(root, "SELECT id, customer_id FROM customer_orders")[1]
    assert {s[0]: s[2] for s in sales} == {order: person_of.get(customer, customer) for order, customer in orders}
    persons.unify_customers(spark, root, warehouse)
    assert stored() == once


def test_a_common_address_and_customers_without_one(spark):
    # Addresses made up for the test.
    mails = [" A@x.example", "a@X.example\t", "b@x.example", None, "", " ", "a@x.example"] + [f"c{i // 2}@x.example" for i in range(600)]
    customers = spark.createDataFrame(list(enumerate(mails)), "id long, email string")
    found = {r.customer_id: r.person_id for r in persons.customer_persons(customers).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 5, 6: 0, **{7 + i: 7 + i - i % 2 for i in range(600)}}
