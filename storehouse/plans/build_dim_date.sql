-- Calendar: one row per day from the earliest to the latest order or movement date.
WITH days AS (
    SELECT order_date AS d FROM customer_orders
    UNION ALL
    SELECT movement_date FROM inventory_movements
), bounds AS (
    SELECT min(d) AS lo, max(d) AS hi FROM days
), calendar AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date
    FROM bounds WHERE lo IS NOT NULL
)
SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS id,
       date,
       CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day,
       monthname(date) AS month_name,
       CAST(quarter(date) AS INTEGER) AS quarter
FROM calendar
