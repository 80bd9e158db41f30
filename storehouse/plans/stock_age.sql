-- Units on hand by day of receipt: the last units to come in are those still there.
WITH m AS (SELECT DISTINCT * FROM inventory_movements),
signed AS (
    SELECT product_id, store_id, movement_date,
           CASE movement_type WHEN 'inbound' THEN quantity WHEN 'outbound' THEN -quantity ELSE 0 END AS units
    FROM m
    WHERE movement_date IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
),
days AS (
    SELECT product_id, store_id, movement_date, sum(greatest(units, 0)) AS received, sum(units) AS net
    FROM signed GROUP BY ALL
),
ends AS (
    SELECT *, sum(net) OVER (PARTITION BY product_id, store_id) AS balance,
           sum(received) OVER (PARTITION BY product_id, store_id ORDER BY movement_date DESC) AS since
    FROM days
)
SELECT product_id, store_id, movement_date AS received_date,
       CAST(least(received, balance - since + received) AS BIGINT) AS units_left,
       CAST((SELECT max(movement_date) FROM inventory_movements) - movement_date AS INTEGER) AS age_days
FROM ends WHERE least(received, balance - since + received) > 0
