-- Product dimension: every product as given, without price and stock.
SELECT id, name, category, supplier_id FROM products
