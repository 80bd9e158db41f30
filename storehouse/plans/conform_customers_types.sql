-- Customers' text values longer than their declared widths.
SELECT id, failed_column, CAST(len AS INTEGER) AS length FROM (
    SELECT id, 'name' AS failed_column, length(name) AS len, 100 AS width FROM customers
    UNION ALL SELECT id, 'email', length(email), 100 FROM customers
    UNION ALL SELECT id, 'gender', length(gender), 10 FROM customers
    UNION ALL SELECT id, 'city', length(city), 50 FROM customers
    UNION ALL SELECT id, 'country', length(country), 50 FROM customers
) WHERE len > width
