-- One row per stock movement id.
SELECT DISTINCT * FROM inventory_movements
