-- Quantity and revenue for every subset of (country, channel, category).
WITH l AS (SELECT DISTINCT * FROM order_items),
enriched AS (
    SELECT c.country, o.sales_channel, p.category, l.quantity, l.quantity * l.unit_price AS rev
    FROM l LEFT JOIN customer_orders o ON l.order_id = o.id
    LEFT JOIN customers c ON o.customer_id = c.id
    LEFT JOIN products p ON l.product_id = p.id
)
SELECT country, sales_channel, category,
       concat_ws(',', CASE WHEN grouping(country) = 1 THEN 'country' END,
                      CASE WHEN grouping(sales_channel) = 1 THEN 'sales_channel' END,
                      CASE WHEN grouping(category) = 1 THEN 'category' END) AS rolled_up,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(rev) AS DECIMAL(31, 2)) AS revenue
FROM enriched
GROUP BY CUBE (country, sales_channel, category)
