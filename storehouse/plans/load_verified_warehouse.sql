-- Rows read, set aside for a broken reference and written, per table.
WITH l AS (SELECT DISTINCT * FROM order_items),
m AS (SELECT DISTINCT * FROM inventory_movements),
lines AS (
    SELECT l.id, (l.order_id IS NOT NULL AND o.id IS NULL) OR (l.product_id IS NOT NULL AND p.id IS NULL)
           OR (o.customer_id IS NOT NULL AND c.id IS NULL) OR (s.store_id IS NOT NULL AND t.id IS NULL) AS broken
    FROM l LEFT JOIN customer_orders o ON o.id = l.order_id LEFT JOIN products p ON p.id = l.product_id
    LEFT JOIN customers c ON c.id = o.customer_id LEFT JOIN order_stores s ON s.id = l.order_id
    LEFT JOIN stores t ON t.id = s.store_id
),
moves AS (
    SELECT m.*, (m.product_id IS NOT NULL AND p.id IS NULL) OR (m.store_id IS NOT NULL AND t.id IS NULL) AS broken
    FROM m LEFT JOIN products p ON p.id = m.product_id LEFT JOIN stores t ON t.id = m.store_id
),
days AS (SELECT order_date AS d FROM customer_orders UNION ALL SELECT movement_date FROM m),
counts AS (
    SELECT 'dim_customer' AS name, count(*) AS seen, 0 AS aside, count(*) AS written FROM customers
    UNION ALL SELECT 'dim_product', count(*), 0, count(*) FROM products
    UNION ALL SELECT 'dim_store', count(*), 0, count(*) FROM stores
    UNION ALL SELECT 'dim_employee', count(*), 0, count(*) FROM employees
    UNION ALL SELECT 'dim_supplier', count(*), 0, count(*) FROM suppliers
    UNION ALL SELECT 'dim_date', max(d) - min(d) + 1, 0, max(d) - min(d) + 1 FROM days
    UNION ALL SELECT 'fact_sales_lines', count(*), count(*) FILTER (broken), count(*) FILTER (NOT broken) FROM lines
    UNION ALL SELECT 'fact_inventory', count(*), count(*) FILTER (broken),
        count(DISTINCT (movement_date, product_id, store_id)) FILTER (
            NOT broken AND movement_date IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL)
    FROM moves
)
SELECT name AS "table", CAST(seen AS BIGINT) AS rows_read, CAST(aside AS BIGINT) AS rows_set_aside,
       CAST(written AS BIGINT) AS rows_written
FROM counts
