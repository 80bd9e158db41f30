-- Each customer's orders numbered by date then id, with days since the previous one.
SELECT id, customer_id, order_date,
       CAST(row_number() OVER w AS BIGINT) AS order_number,
       CAST(order_date - lag(order_date) OVER w AS INTEGER) AS days_since_previous
FROM customer_orders
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, id)
