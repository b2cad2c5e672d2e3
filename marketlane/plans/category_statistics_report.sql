-- Every category ranked by completed quantity (a product counts once per link), ties by name.
WITH lines AS (SELECT DISTINCT ON (id) id, order_id, product_id, quantity FROM order_product),
sold AS (
  SELECT cp.category_id, SUM(l.quantity) AS sold
  FROM category_product cp
  JOIN lines l ON l.product_id = cp.product_id
  JOIN products p ON p.id = l.product_id
  JOIN shop_orders o ON o.id = l.order_id AND o.status = 'COMPLETE'
  GROUP BY cp.category_id
),
totals AS (
  SELECT c.name, CAST(COALESCE(s.sold, 0) AS BIGINT) AS sold
  FROM categories c LEFT JOIN sold s ON s.category_id = c.id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sold DESC, name ASC) AS INTEGER) AS rank, name, sold
FROM totals
