-- Store dimension: every store as given, without the manager.
SELECT id, name, city, country FROM stores
