-- Per product: units sold, units received and their ratio.
WITH l AS (SELECT DISTINCT * FROM order_items),
m AS (SELECT DISTINCT * FROM inventory_movements),
sold AS (SELECT product_id, sum(quantity) AS q FROM l GROUP BY product_id),
received AS (
    SELECT product_id, sum(quantity) AS q FROM m WHERE movement_type = 'inbound' GROUP BY product_id
)
SELECT p.id, CAST(coalesce(s.q, 0) AS BIGINT) AS units_sold,
       CAST(coalesce(r.q, 0) AS BIGINT) AS units_received,
       CASE WHEN coalesce(r.q, 0) <> 0
            THEN CAST(coalesce(s.q, 0) AS DOUBLE) / CAST(r.q AS DOUBLE) END AS sell_through
FROM products p LEFT JOIN sold s ON s.product_id = p.id LEFT JOIN received r ON r.product_id = p.id
