-- Every order's total recomputed from its distinct lines; flags stored prices that disagree.
WITH lines AS (SELECT DISTINCT ON (id) id, order_id, product_id, quantity FROM order_product),
per_order AS (
  SELECT l.order_id, SUM(l.quantity * p.price) AS line_total,
         COUNT(*) FILTER (WHERE p.id IS NULL) AS unknown_lines
  FROM lines l LEFT JOIN products p ON p.id = l.product_id
  GROUP BY l.order_id
)
SELECT o.id AS order_id, o.price AS stored_price, COALESCE(po.line_total, 0.0) AS line_total,
       CAST(COALESCE(po.unknown_lines, 0) AS BIGINT) AS unknown_lines,
       COALESCE(po.unknown_lines, 0) = 0 AND abs(o.price - COALESCE(po.line_total, 0.0)) <= 0.01 AS matches
FROM shop_orders o LEFT JOIN per_order po ON po.order_id = o.id
