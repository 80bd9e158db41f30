-- Per store: stock positions, units on hand and their value at catalogue price.
WITH m AS (
    SELECT DISTINCT * FROM inventory_movements
    WHERE movement_date IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
), balances AS (
    SELECT product_id, store_id,
           coalesce(sum(CASE WHEN movement_type = 'inbound' THEN quantity
                             WHEN movement_type = 'outbound' THEN -quantity END), 0) AS balance
    FROM m GROUP BY 1, 2
)
SELECT b.store_id, CAST(count(*) AS BIGINT) AS positions,
       CAST(coalesce(sum(CASE WHEN b.balance > 0 THEN b.balance END), 0) AS BIGINT)
           AS units_on_hand,
       CAST(coalesce(sum(CASE WHEN b.balance > 0 THEN b.balance * p.unit_price END), 0)
            AS DECIMAL(38, 2)) AS stock_value,
       CAST(count(*) FILTER (WHERE b.balance < 0) AS BIGINT) AS negative_positions,
       CAST(coalesce(sum(CASE WHEN b.balance > 0 AND p.unit_price IS NULL THEN b.balance END), 0)
            AS BIGINT) AS unpriced_units
FROM balances b LEFT JOIN products p ON p.id = b.product_id
GROUP BY b.store_id
