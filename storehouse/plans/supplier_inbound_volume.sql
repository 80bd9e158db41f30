-- Monthly units received per supplier of the products received.
WITH m AS (SELECT DISTINCT * FROM inventory_movements)
SELECT CAST(date_trunc('month', m.movement_date) AS DATE) AS month, p.supplier_id,
       CAST(sum(m.quantity) AS BIGINT) AS inbound_quantity,
       CAST(count(*) AS BIGINT) AS movement_count
FROM m LEFT JOIN products p ON m.product_id = p.id
WHERE m.movement_type = 'inbound' AND m.movement_date IS NOT NULL
GROUP BY 1, 2
