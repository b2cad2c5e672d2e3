-- Per lower-cased customer email: order count, completed count, value and time span.
SELECT lower(email) AS customer, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE status = 'COMPLETE') AS completed_orders,
       SUM(price) AS total_price,
       COALESCE(SUM(price) FILTER (WHERE status = 'COMPLETE'), 0.0) AS completed_price,
       MIN(time) AS first_order, MAX(time) AS last_order
FROM shop_orders
GROUP BY 1
