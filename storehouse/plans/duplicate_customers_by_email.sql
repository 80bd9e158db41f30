-- Customers sharing a trimmed, lower-cased e-mail with another customer.
WITH keyed AS (
    SELECT id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key FROM customers
), valid AS (
    SELECT * FROM keyed WHERE email_key IS NOT NULL AND email_key <> ''
)
SELECT id, email_key, CAST(count(*) OVER (PARTITION BY email_key) AS BIGINT) AS group_size
FROM valid
QUALIFY count(*) OVER (PARTITION BY email_key) >= 2
