-- Filled and broken references of the facts and rollups, counted over the rows they hold.
WITH l AS (SELECT DISTINCT * FROM order_items),
m AS (SELECT DISTINCT * FROM inventory_movements),
days AS (SELECT order_date AS d FROM customer_orders UNION ALL SELECT movement_date FROM m),
dated AS (
    SELECT l.*, o.id AS known_order, o.order_date, o.sales_channel, p.category, c.country
    FROM l LEFT JOIN customer_orders o ON o.id = l.order_id
    LEFT JOIN products p ON p.id = l.product_id LEFT JOIN customers c ON c.id = o.customer_id
),
stock AS (
    SELECT DISTINCT movement_date, product_id, store_id FROM m
    WHERE movement_date IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
),
by_product AS (SELECT DISTINCT order_date, product_id FROM dated),
by_order AS (SELECT DISTINCT order_date, known_order FROM dated),
refs AS (
    SELECT 'fact_sales' AS "table", 'date_id' AS column_name, 'dim_date' AS dimension, order_date AS d,
           CAST(NULL AS BIGINT) AS v
    FROM customer_orders
    UNION ALL SELECT 'fact_inventory', 'date_id', 'dim_date', movement_date, NULL FROM stock
    UNION ALL SELECT 'agg_daily_sales_product', 'date_id', 'dim_date', order_date, NULL FROM by_product
    UNION ALL SELECT 'agg_daily_sales_channel', 'date_id', 'dim_date', order_date, NULL
              FROM (SELECT DISTINCT order_date, sales_channel FROM dated)
    UNION ALL SELECT 'agg_daily_sales_category', 'date_id', 'dim_date', order_date, NULL
              FROM (SELECT DISTINCT order_date, category FROM dated)
    UNION ALL SELECT 'agg_sales_country_channel', 'date_id', 'dim_date', order_date, NULL
              FROM (SELECT DISTINCT order_date, country FROM dated)
    UNION ALL SELECT 'agg_frequent_customers', 'date_id', 'dim_date', order_date, NULL FROM by_order
    UNION ALL SELECT 'fact_sales', 'customer_id', 'dim_customer', NULL, customer_id FROM customer_orders
    UNION ALL SELECT 'agg_frequent_customers', 'customer_id', 'dim_customer', NULL, known_order FROM by_order
    UNION ALL SELECT 'agg_daily_sales_product', 'product_id', 'dim_product', NULL, product_id FROM by_product
    UNION ALL SELECT 'fact_inventory', 'product_id', 'dim_product', NULL, product_id FROM stock
    UNION ALL SELECT 'fact_inventory', 'store_id', 'dim_store', NULL, store_id FROM stock
)
SELECT "table", column_name, dimension, count(coalesce(CAST(d AS VARCHAR), CAST(v AS VARCHAR))) AS filled_rows,
       count(*) FILTER (
           CASE dimension
               WHEN 'dim_date' THEN d IS NOT NULL
                    AND NOT (d BETWEEN (SELECT min(d) FROM days) AND (SELECT max(d) FROM days))
               WHEN 'dim_customer' THEN v IS NOT NULL AND v NOT IN (SELECT id FROM customers)
               WHEN 'dim_product' THEN v IS NOT NULL AND v NOT IN (SELECT id FROM products)
               ELSE v IS NOT NULL AND v NOT IN (SELECT id FROM stores)
           END) AS broken_rows
FROM refs GROUP BY ALL
