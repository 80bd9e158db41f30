-- Lines (one per id) charged at a price other than their product's catalogue price.
WITH l AS (SELECT DISTINCT * FROM order_items)
SELECT l.id, l.product_id, l.unit_price, p.unit_price AS catalogue_price,
       CAST(l.unit_price - p.unit_price AS DECIMAL(11, 2)) AS difference
FROM l JOIN products p ON l.product_id = p.id
WHERE l.unit_price IS NOT NULL AND p.unit_price IS NOT NULL AND l.unit_price <> p.unit_price
