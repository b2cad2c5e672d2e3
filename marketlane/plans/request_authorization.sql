-- Role-check verdict of every API request and lifecycle request.
WITH roles(action, need) AS (VALUES
  ('update', 'owner'), ('product_statistics', 'owner'), ('category_statistics', 'owner'),
  ('search', 'customer'), ('order', 'customer'), ('status', 'customer'), ('delivered', 'customer'),
  ('pay', 'customer'), ('orders_to_deliver', 'courier'), ('pick_up_order', 'courier'), ('delete', 'any'),
  ('register_customer', NULL), ('register_courier', NULL), ('login', NULL)),
reqs AS (
  SELECT 'api_requests' AS source, seq, action, role FROM (SELECT DISTINCT ON (seq) * FROM api_requests)
  UNION ALL
  SELECT 'order_events', seq, action, role FROM (SELECT DISTINCT ON (seq) * FROM order_events))
SELECT r.source, r.seq, r.action, x.need AS required_role,
  CASE WHEN x.action IS NULL THEN 'Missing Authorization Header'
       WHEN x.need = 'any' AND r.role IS NULL THEN 'Missing Authorization Header'
       WHEN x.need IS NOT NULL AND x.need <> 'any' AND (r.role IS NULL OR r.role <> x.need) THEN 'Missing Authorization Header'
  END AS error
FROM reqs r LEFT JOIN roles x ON x.action = r.action
