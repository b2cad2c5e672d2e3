-- Orders per number of distinct lines (0 for empty orders), with their total units.
WITH lines AS (SELECT DISTINCT ON (id) id, order_id, quantity FROM order_product),
per_order AS (
  SELECT o.id, COUNT(l.id) AS lines, COALESCE(SUM(l.quantity), 0) AS units
  FROM shop_orders o LEFT JOIN lines l ON l.order_id = o.id
  GROUP BY o.id
)
SELECT CAST(lines AS BIGINT) AS lines, COUNT(*) AS orders, CAST(SUM(units) AS BIGINT) AS units
FROM per_order GROUP BY lines
