-- Per product: distinct buyers on completed orders, and buyers with two or more such orders.
WITH per_buyer AS (
  SELECT l.product_id, lower(o.email) AS customer, COUNT(DISTINCT o.id) AS orders
  FROM order_product l
  JOIN shop_orders o ON o.id = l.order_id AND o.status = 'COMPLETE'
  JOIN products p ON p.id = l.product_id
  GROUP BY 1, 2
)
SELECT product_id, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE orders >= 2) AS repeat_buyers
FROM per_buyer GROUP BY product_id
