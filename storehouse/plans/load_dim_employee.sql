-- Employee dimension: every employee as given.
SELECT id, name, position, store_id FROM employees
