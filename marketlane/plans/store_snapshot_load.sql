-- Per stored table: rows read, distinct rows kept, and keys carried by several different rows.
WITH t AS (
  SELECT 'products' AS table_name, COUNT(*) AS rows_in, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) AS rows_out,
         (SELECT COUNT(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM products) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS conflicting_keys FROM products
  UNION ALL SELECT 'categories', COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM categories)),
         (SELECT COUNT(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM categories) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) FROM categories
  UNION ALL SELECT 'category_product', COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM category_product)),
         (SELECT COUNT(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM category_product) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) FROM category_product
  UNION ALL SELECT 'accounts', COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM accounts)),
         (SELECT COUNT(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM accounts) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) FROM accounts
  UNION ALL SELECT 'shop_orders', COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders)),
         (SELECT COUNT(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM shop_orders) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) FROM shop_orders
  UNION ALL SELECT 'order_product', COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_product)),
         (SELECT COUNT(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM order_product) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) FROM order_product
  UNION ALL SELECT 'escrows', COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM escrows)),
         (SELECT COUNT(*) FROM (SELECT contract FROM (SELECT DISTINCT * FROM escrows) WHERE contract IS NOT NULL GROUP BY contract HAVING COUNT(*) > 1)) FROM escrows
)
SELECT table_name, CAST(rows_in AS BIGINT) AS rows_in, CAST(rows_out AS BIGINT) AS rows_out, CAST(conflicting_keys AS BIGINT) AS conflicting_keys FROM t
