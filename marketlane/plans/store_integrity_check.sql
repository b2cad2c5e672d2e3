-- Breaches per table and rule: not-null, duplicate keys, case-insensitive uniqueness,
-- lengths in characters and references to missing ids.
SELECT 'products' AS table_name, 'not_null:id' AS rule, COUNT(*) FILTER (WHERE id IS NULL) AS violations FROM products
UNION ALL SELECT 'products' AS table_name, 'not_null:name' AS rule, COUNT(*) FILTER (WHERE name IS NULL) AS violations FROM products
UNION ALL SELECT 'products' AS table_name, 'not_null:price' AS rule, COUNT(*) FILTER (WHERE price IS NULL) AS violations FROM products
UNION ALL SELECT 'products', 'duplicate_key', COUNT(*) - COUNT(DISTINCT id) FROM products
UNION ALL SELECT 'products', 'unique_name', COUNT(*) - COUNT(DISTINCT lower(name)) FROM products
UNION ALL SELECT 'products', 'max_length:name', COUNT(*) FILTER (WHERE length(name) > 45) FROM products
UNION ALL SELECT 'categories' AS table_name, 'not_null:id' AS rule, COUNT(*) FILTER (WHERE id IS NULL) AS violations FROM categories
UNION ALL SELECT 'categories' AS table_name, 'not_null:name' AS rule, COUNT(*) FILTER (WHERE name IS NULL) AS violations FROM categories
UNION ALL SELECT 'categories', 'duplicate_key', COUNT(*) - COUNT(DISTINCT id) FROM categories
UNION ALL SELECT 'categories', 'unique_name', COUNT(*) - COUNT(DISTINCT lower(name)) FROM categories
UNION ALL SELECT 'categories', 'max_length:name', COUNT(*) FILTER (WHERE length(name) > 25) FROM categories
UNION ALL SELECT 'category_product' AS table_name, 'not_null:id' AS rule, COUNT(*) FILTER (WHERE id IS NULL) AS violations FROM category_product
UNION ALL SELECT 'category_product' AS table_name, 'not_null:product_id' AS rule, COUNT(*) FILTER (WHERE product_id IS NULL) AS violations FROM category_product
UNION ALL SELECT 'category_product' AS table_name, 'not_null:category_id' AS rule, COUNT(*) FILTER (WHERE category_id IS NULL) AS violations FROM category_product
UNION ALL SELECT 'category_product', 'duplicate_key', COUNT(*) - COUNT(DISTINCT id) FROM category_product
UNION ALL SELECT 'shop_orders' AS table_name, 'not_null:id' AS rule, COUNT(*) FILTER (WHERE id IS NULL) AS violations FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'not_null:status' AS rule, COUNT(*) FILTER (WHERE status IS NULL) AS violations FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'not_null:price' AS rule, COUNT(*) FILTER (WHERE price IS NULL) AS violations FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'not_null:time' AS rule, COUNT(*) FILTER (WHERE time IS NULL) AS violations FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'not_null:email' AS rule, COUNT(*) FILTER (WHERE email IS NULL) AS violations FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'not_null:contract' AS rule, COUNT(*) FILTER (WHERE contract IS NULL) AS violations FROM shop_orders
UNION ALL SELECT 'shop_orders', 'duplicate_key', COUNT(*) - COUNT(DISTINCT id) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'max_length:status', COUNT(*) FILTER (WHERE length(status) > 15) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'max_length:email', COUNT(*) FILTER (WHERE length(email) > 256) FROM shop_orders
UNION ALL SELECT 'order_product' AS table_name, 'not_null:id' AS rule, COUNT(*) FILTER (WHERE id IS NULL) AS violations FROM order_product
UNION ALL SELECT 'order_product' AS table_name, 'not_null:quantity' AS rule, COUNT(*) FILTER (WHERE quantity IS NULL) AS violations FROM order_product
UNION ALL SELECT 'order_product' AS table_name, 'not_null:product_id' AS rule, COUNT(*) FILTER (WHERE product_id IS NULL) AS violations FROM order_product
UNION ALL SELECT 'order_product' AS table_name, 'not_null:order_id' AS rule, COUNT(*) FILTER (WHERE order_id IS NULL) AS violations FROM order_product
UNION ALL SELECT 'order_product', 'duplicate_key', COUNT(*) - COUNT(DISTINCT id) FROM order_product
UNION ALL SELECT 'accounts' AS table_name, 'not_null:id' AS rule, COUNT(*) FILTER (WHERE id IS NULL) AS violations FROM accounts
UNION ALL SELECT 'accounts' AS table_name, 'not_null:email' AS rule, COUNT(*) FILTER (WHERE email IS NULL) AS violations FROM accounts
UNION ALL SELECT 'accounts' AS table_name, 'not_null:password_digest' AS rule, COUNT(*) FILTER (WHERE password_digest IS NULL) AS violations FROM accounts
UNION ALL SELECT 'accounts' AS table_name, 'not_null:forename' AS rule, COUNT(*) FILTER (WHERE forename IS NULL) AS violations FROM accounts
UNION ALL SELECT 'accounts' AS table_name, 'not_null:surname' AS rule, COUNT(*) FILTER (WHERE surname IS NULL) AS violations FROM accounts
UNION ALL SELECT 'accounts' AS table_name, 'not_null:user_type' AS rule, COUNT(*) FILTER (WHERE user_type IS NULL) AS violations FROM accounts
UNION ALL SELECT 'accounts', 'duplicate_key', COUNT(*) - COUNT(DISTINCT id) FROM accounts
UNION ALL SELECT 'accounts', 'unique_email', COUNT(*) - COUNT(DISTINCT lower(email)) FROM accounts
UNION ALL SELECT 'accounts', 'max_length:email', COUNT(*) FILTER (WHERE length(email) > 256) FROM accounts
UNION ALL SELECT 'accounts', 'max_length:forename', COUNT(*) FILTER (WHERE length(forename) > 256) FROM accounts
UNION ALL SELECT 'accounts', 'max_length:surname', COUNT(*) FILTER (WHERE length(surname) > 256) FROM accounts
UNION ALL SELECT 'accounts', 'max_length:user_type', COUNT(*) FILTER (WHERE length(user_type) > 10) FROM accounts
UNION ALL SELECT 'category_product', 'foreign_key:product_id', COUNT(*) FROM category_product WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
UNION ALL SELECT 'category_product', 'foreign_key:category_id', COUNT(*) FROM category_product WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories WHERE id IS NOT NULL)
UNION ALL SELECT 'order_product', 'foreign_key:product_id', COUNT(*) FROM order_product WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
UNION ALL SELECT 'order_product', 'foreign_key:order_id', COUNT(*) FROM order_product WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)
