-- Products' names and categories longer than their declared widths.
SELECT id, failed_column, CAST(len AS INTEGER) AS length FROM (
    SELECT id, 'name' AS failed_column, length(name) AS len, 100 AS width FROM products
    UNION ALL SELECT id, 'category', length(category), 50 FROM products
) WHERE len > width
