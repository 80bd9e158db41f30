-- Per product: stock on hand, daily units sold over the last 28 days, days of cover.
WITH m AS (
    SELECT DISTINCT * FROM inventory_movements
    WHERE movement_date IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
), balance AS (
    SELECT product_id, sum(coalesce(CASE WHEN movement_type = 'inbound' THEN quantity
                                         WHEN movement_type = 'outbound' THEN -quantity END, 0))
           AS b
    FROM m GROUP BY product_id
), d AS (SELECT max(order_date) AS latest FROM customer_orders),
l AS (SELECT DISTINCT * FROM order_items),
sold AS (
    SELECT l.product_id, sum(l.quantity) AS q
    FROM l, d
    WHERE l.product_id IS NOT NULL AND l.order_id IN (
        SELECT id FROM customer_orders, d AS dd
        WHERE order_date BETWEEN dd.latest - 27 AND dd.latest)
    GROUP BY l.product_id
)
SELECT p.id, CAST(coalesce(b.b, 0) AS BIGINT) AS balance,
       CAST(coalesce(s.q, 0) AS DOUBLE) / 28.0 AS daily_units,
       CASE WHEN coalesce(b.b, 0) > 0 AND coalesce(s.q, 0) > 0
            THEN CAST(b.b AS DOUBLE) / (CAST(s.q AS DOUBLE) / 28.0) END AS cover_days
FROM products p LEFT JOIN balance b ON b.product_id = p.id LEFT JOIN sold s ON s.product_id = p.id
