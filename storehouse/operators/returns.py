"""How likely customers are to order again, learned from their own past.

Customers are put into groups by how often and how lately they ordered as of some
day.  The share of each group that ordered within the following days is the chance
given to customers in the same group on a later day.  Only counts per group are kept,
so the model is a small table whatever the number of customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Groups double in width; customers with more orders share the last one.
MOST_GROUPS = 10
#: A small group counts as if so many more customers had done like the wider group.
PRIOR_CUSTOMERS = 200
PRIOR_OFTEN = 20


def _often(orders: str) -> Column:
    """Half-octaves of the number of orders."""
    return F.least(F.floor(2 * F.log2(F.greatest(F.col(orders), F.lit(1)))), F.lit(MOST_GROUPS))


def _lately(days: Column) -> Column:
    """Octaves of the months since the last order."""
    return F.floor(F.log2(F.floor(days / 30) + 1))


def order_counts(orders: DataFrame, days: int) -> DataFrame:
    """Per customer, orders and last order as of three days, each ``days`` before the next.

    ``orders_0`` and ``last_0`` are as of the latest order of all, ``orders_1`` and
    ``last_1`` as of ``days`` earlier, and so on.  ``as_of_0`` .. are these days.
    Orders without a date or customer do not count.
    """
    dated = orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    latest = orders.select(F.max("order_date")).scalar()
    measures = []
    for i in range(3):
        past = F.col("order_date") <= F.date_sub(latest, i * days)
        measures += [F.count_if(past).alias(f"orders_{i}"),
                     F.max(F.when(past, F.col("order_date"))).alias(f"last_{i}")]
    as_of = [F.date_sub(latest, i * days).alias(f"as_of_{i}") for i in range(3)]
    return dated.groupBy("customer_id").agg(*measures).select("*", *as_of)


def _grouped(customers: DataFrame, i: int) -> DataFrame:
    return (customers.where(F.col(f"orders_{i}") > 0)
            .withColumn("often", _often(f"orders_{i}"))
            .withColumn("lately", _lately(F.datediff(f"as_of_{i}", f"last_{i}"))))


def return_scores(customers: DataFrame, i: int, name: str) -> DataFrame:
    """``customer_id`` and the chance ``name`` of an order in the days after ``as_of_i``.

    Learned from who, among the customers as of one step earlier, ordered in the
    step up to ``as_of_i``.
    """
    again = F.col(f"orders_{i}") > F.col(f"orders_{i + 1}")
    groups = (_grouped(customers, i + 1).groupBy("often", "lately")
              .agg(F.count_if(again).alias("again"), F.count("*").alias("all")))
    whole = groups.select((F.coalesce(F.sum("again"), F.lit(0)) + 1) / (F.coalesce(F.sum("all"), F.lit(0)) + 2)).scalar()

    def share(again_count: str, all_count: str, wider: Column, prior: int) -> Column:
        return ((F.coalesce(again_count, F.lit(0)) + prior * wider) / (F.coalesce(all_count, F.lit(0)) + prior))

    by_often = groups.groupBy("often").agg(F.sum("again").alias("often_again"), F.sum("all").alias("often_all"))
    often = share("often_again", "often_all", whole, PRIOR_OFTEN)
    return (_grouped(customers, i).join(F.broadcast(by_often), "often", "left")
            .join(F.broadcast(groups), ["often", "lately"], "left")
            .select("customer_id", share("again", "all", often, PRIOR_CUSTOMERS).alias(name)))
