-- The n-th surplus unit of a product goes to its n-th missing unit.
WITH l AS (SELECT DISTINCT * FROM order_items),
m AS (SELECT DISTINCT * FROM inventory_movements),
stock AS (
    SELECT product_id, store_id,
           sum(CASE movement_type WHEN 'inbound' THEN quantity WHEN 'outbound' THEN -quantity END) AS units
    FROM m WHERE movement_date IS NOT NULL GROUP BY ALL
),
demand AS (
    SELECT l.product_id, s.store_id, sum(l.quantity) AS units
    FROM l JOIN customer_orders o ON o.id = l.order_id JOIN order_stores s ON s.id = l.order_id
    WHERE o.order_date > (SELECT max(order_date) FROM customer_orders) - 90 GROUP BY ALL
),
spare AS (
    SELECT product_id, store_id, greatest(coalesce(stock.units, 0), 0) - greatest(coalesce(demand.units, 0), 0) AS units
    FROM stock FULL JOIN demand USING (product_id, store_id)
    WHERE product_id IS NOT NULL AND store_id IN (SELECT id FROM stores)
),
ranges AS (
    SELECT *, sum(abs(units)) OVER (PARTITION BY product_id, units > 0 ORDER BY abs(units) DESC, store_id
                                    ROWS UNBOUNDED PRECEDING) AS until
    FROM spare WHERE units <> 0
)
SELECT g.product_id, g.store_id AS from_store_id, t.store_id AS to_store_id,
       CAST(least(g.until, t.until) - greatest(g.until - g.units, t.until + t.units) AS BIGINT) AS units
FROM ranges g JOIN ranges t ON t.product_id = g.product_id AND g.units > 0 AND t.units < 0
WHERE least(g.until, t.until) > greatest(g.until - g.units, t.until + t.units)
