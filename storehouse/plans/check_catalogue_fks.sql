-- Broken product-supplier, employee-store and store-manager references.
SELECT 'products' AS "table", 'supplier_id' AS "column", id, supplier_id AS value FROM products
WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT id FROM suppliers)
UNION ALL
SELECT 'employees', 'store_id', id, store_id FROM employees
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT id FROM stores)
UNION ALL
SELECT 'stores', 'manager_id', id, manager_id FROM stores
WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT id FROM employees)
