"""One customer record per person, and the sales fact by person.

Customers are one person if they share an e-mail address, whatever its case and outer
white space.  The person has the lowest id of its customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storehouse import schemas
from storehouse.functions.measures import sum_or_zero
from storehouse.operators.facts import order_line_summary
from storehouse.operators.lines import left_join_spreading_nulls
from storehouse.operators.quality import normalized_email
from storehouse.plans.loads import distinct_lines, fact_sales_rows
from storehouse.schemas import BIGINT, _spec
from storehouse.session import warehouse_dir
from storehouse.sinks.load_record import record_load
from storehouse.sinks.publish import publish_table
from storehouse.sinks.staging import Staging
from storehouse.sources.extracts import Extracts

CUSTOMER_PERSON = _spec("customer_person", [("customer_id", BIGINT), ("person_id", BIGINT)], key=("customer_id",))
#: An address of more than one customer in so many is looked up without moving its customers.
COMMON_SHARE = 256


def customer_persons(customers: DataFrame) -> DataFrame:
    """``customer_id, person_id`` of every customer; without an address each is a person.

    Addresses with a large share of all customers, of which there are fewer than
    ``COMMON_SHARE``, are broadcast, so their customers never meet in one task.
    """
    keyed = customers.select(F.col("id").alias("customer_id"), F.nullif(normalized_email(), F.lit("")).alias("email_key"))
    persons = keyed.where("email_key IS NOT NULL").groupBy("email_key").agg(
        F.min("customer_id").alias("person_id"), F.count("*").alias("records"))
    common = persons.where(F.col("records") > F.lit(customers.count() / COMMON_SHARE)).select(
        "email_key", F.col("person_id").alias("common_person_id"))
    # No address begins with a space, so such a key spreads customers that need no further look.
    no_key = F.concat(F.lit(" "), F.col("customer_id").cast("string"))
    found = keyed.join(F.broadcast(common), "email_key", "left").withColumn(
        "email_key", F.when(F.col("email_key").isNull() | F.col("common_person_id").isNotNull(), no_key)
        .otherwise(F.col("email_key")))
    found = found.join(persons.drop("records"), "email_key", "left")
    return found.select("customer_id", F.coalesce("common_person_id", "person_id", "customer_id").alias("person_id"))


def person_records(customers: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per person: the number of its records, and each value from its latest record that has one."""
    rows = customers.join(persons.withColumnRenamed("customer_id", "id"), "id")
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("id"))).alias(c)
              for c in schemas.DIM_CUSTOMER.column_names if c != "id"]
    return rows.groupBy("person_id").agg(F.count("*").alias("records"), *latest)


def unify_customers(spark: SparkSession, source_root: str, warehouse_root: str | None = None) -> DataFrame:
    """Publish who is who, one customer row per person, and the sales fact by person.

    The tables ``customer_person``, ``dim_customer`` and ``fact_sales`` form a warehouse of
    their own, ``persons`` under the warehouse folder; each is replaced all at once.  Orders
    of unknown customers keep their customer id.  Returns per person its record, orders and revenue.
    """
    ex = Extracts(spark, source_root)
    warehouse = warehouse_dir(spark, warehouse_root) + "/persons"
    with Staging(spark) as staging:
        totals = staging.stage(order_line_summary(distinct_lines(ex)), "order-totals")
        persons = publish_table(customer_persons(ex.customers), warehouse, CUSTOMER_PERSON)
        records = staging.stage(person_records(ex.customers, persons.rows), "persons")
        customers = publish_table(records.withColumnRenamed("person_id", "id"), warehouse, schemas.DIM_CUSTOMER)
        sales = left_join_spreading_nulls(fact_sales_rows(ex, totals=totals), persons.rows, "customer_id")
        sales = publish_table(sales.withColumn("customer_id", F.coalesce("person_id", "customer_id")),
                              warehouse, schemas.FACT_SALES)
        record_load(spark, warehouse, "unify_customers",
                    [(t.table, None, None, t.row_count) for t in (persons, customers, sales)])
        revenue = totals.where("order_id IS NOT NULL").select(F.col("order_id").alias("id"), "revenue")
        bought = sales.rows.where("customer_id IS NOT NULL").join(revenue, "id", "left").groupBy(
            F.col("customer_id").alias("person_id")).agg(
            F.count("*").alias("orders"), sum_or_zero("revenue", "decimal(31,2)").alias("revenue"))
        report = records.join(bought, "person_id", "left").select(
            *records.columns, F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce("revenue", F.lit(0)).cast("decimal(31,2)").alias("revenue"))
        return publish_table(report, warehouse, PERSON_SALES).rows


PERSON_SALES = _spec("person_sales", [("person_id", BIGINT), ("records", BIGINT), *schemas.DIM_CUSTOMER.columns[1:],
                                      ("orders", BIGINT), ("revenue", schemas.REVENUE_SUM)], key=("person_id",))
