-- Per month: first-time customers and all ordering customers.
WITH o AS (
    SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM customer_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), firsts AS (SELECT customer_id, min(month) AS month FROM o GROUP BY customer_id)
SELECT a.month,
       CAST((SELECT count(*) FROM firsts f WHERE f.month = a.month) AS BIGINT) AS new_customers,
       CAST(count(DISTINCT a.customer_id) AS BIGINT) AS active_customers
FROM o a GROUP BY a.month
