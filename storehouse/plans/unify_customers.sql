-- One row per person: customers with one e-mail address, their latest known values, orders and revenue.
WITH l AS (SELECT DISTINCT * FROM order_items),
keyed AS (
    SELECT *, coalesce(nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), ''), chr(1) || id) AS person
    FROM customers
),
persons AS (SELECT *, min(id) OVER (PARTITION BY person) AS person_id FROM keyed),
revenue AS (SELECT order_id, sum(quantity * unit_price) AS revenue FROM l GROUP BY order_id),
bought AS (
    SELECT p.person_id, count(*) AS orders, sum(r.revenue) AS revenue
    FROM customer_orders o JOIN persons p ON p.id = o.customer_id LEFT JOIN revenue r ON r.order_id = o.id
    GROUP BY p.person_id
)
SELECT p.person_id, count(*) AS records,
       arg_max(name, id) FILTER (name IS NOT NULL) AS name, arg_max(gender, id) FILTER (gender IS NOT NULL) AS gender,
       arg_max(age, id) FILTER (age IS NOT NULL) AS age, arg_max(city, id) FILTER (city IS NOT NULL) AS city,
       arg_max(country, id) FILTER (country IS NOT NULL) AS country,
       coalesce(any_value(b.orders), 0) AS orders,
       CAST(coalesce(any_value(b.revenue), 0) AS DECIMAL(31, 2)) AS revenue
FROM persons p LEFT JOIN bought b ON b.person_id = p.person_id GROUP BY p.person_id
