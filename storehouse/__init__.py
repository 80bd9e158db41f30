"""Spark-native retail warehouse.

Turns the operational extracts of an electronics retailer (suppliers, products,
customers, stores, employees, customer orders, order lines and the stock ledger)
into a star schema of dimensions, a sales fact, an inventory fact and daily
sales rollups, plus data-quality checks and analytical reports.

Layout:

* ``storehouse.schemas``    declared table specs (types, keys, text widths)
* ``storehouse.sources``    readers: Parquet extracts, JDBC, INSERT-statement dumps
* ``storehouse.sinks``      atomic, versioned table publishing and JDBC export
* ``storehouse.functions``  reusable column expressions (calendar keys, revenue)
* ``storehouse.operators``  pure DataFrame -> DataFrame transformations
* ``storehouse.plans``      runnable jobs taking ``(spark, source_root)``
* ``storehouse.streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
