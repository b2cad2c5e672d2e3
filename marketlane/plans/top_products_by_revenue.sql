-- The 100 existing products with the highest completed revenue, ties by product id.
WITH lines AS (SELECT DISTINCT ON (id) id, order_id, product_id, quantity FROM order_product),
per_product AS (
  SELECT p.id AS product_id, p.name, SUM(l.quantity) AS quantity, SUM(l.quantity * p.price) AS revenue
  FROM lines l
  JOIN shop_orders o ON o.id = l.order_id AND o.status = 'COMPLETE'
  JOIN products p ON p.id = l.product_id
  GROUP BY p.id, p.name
  HAVING SUM(l.quantity * p.price) > 0
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, name, CAST(quantity AS BIGINT) AS quantity, revenue
FROM per_product
ORDER BY revenue DESC, product_id
LIMIT 100
