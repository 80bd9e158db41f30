-- Customer dimension: every customer as given, without e-mail.
SELECT id, name, gender, age, city, country FROM customers
