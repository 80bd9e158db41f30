-- Supplier dimension: every supplier as given, without the contact.
SELECT id, name, country FROM suppliers
