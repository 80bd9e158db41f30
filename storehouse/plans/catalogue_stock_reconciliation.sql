-- Each product's recorded stock against its net movements over all stores and dates.
WITH m AS (SELECT DISTINCT * FROM inventory_movements),
net AS (
    SELECT product_id, sum(CASE WHEN movement_type = 'inbound' THEN quantity
                                WHEN movement_type = 'outbound' THEN -quantity END) AS net
    FROM m GROUP BY product_id
)
SELECT p.id, p.stock AS recorded_stock,
       CAST(coalesce(n.net, 0) AS BIGINT) AS ledger_balance,
       CAST(coalesce(n.net, 0) - p.stock AS BIGINT) AS difference
FROM products p LEFT JOIN net n ON n.product_id = p.id
