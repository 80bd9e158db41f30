-- One row per order line id.
SELECT DISTINCT * FROM order_items
