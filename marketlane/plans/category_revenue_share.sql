-- Each category's completed revenue and its share of the revenue of all categories.
WITH lines AS (SELECT DISTINCT ON (id) id, order_id, product_id, quantity FROM order_product),
rev AS (
  SELECT cp.category_id, SUM(l.quantity * p.price) AS revenue
  FROM lines l
  JOIN shop_orders o ON o.id = l.order_id AND o.status = 'COMPLETE'
  JOIN products p ON p.id = l.product_id
  JOIN category_product cp ON cp.product_id = l.product_id
  GROUP BY cp.category_id
),
per_cat AS (
  SELECT c.id AS category_id, c.name, COALESCE(r.revenue, 0.0) AS revenue
  FROM categories c LEFT JOIN rev r ON r.category_id = c.id
)
SELECT category_id, name, revenue,
       CASE WHEN SUM(revenue) OVER () <> 0 THEN revenue / SUM(revenue) OVER () END AS share
FROM per_cat
