-- Lines by how many days after their order's date they were entered.
WITH l AS (SELECT DISTINCT * FROM order_items),
late AS (
    SELECT e.entered_on - o.order_date AS days
    FROM l JOIN customer_orders o ON o.id = l.order_id JOIN order_item_entries e ON e.id = l.id
    WHERE o.order_date IS NOT NULL AND e.entered_on IS NOT NULL
)
SELECT CAST(days AS INTEGER) AS days_late, count(*) AS line_count,
       (SELECT count(*) FROM late AS earlier WHERE earlier.days <= late.days)
           / CAST((SELECT count(*) FROM late) AS DOUBLE) AS covered_share
FROM late WHERE days > 0 GROUP BY days
