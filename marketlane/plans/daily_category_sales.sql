-- Completed quantity and revenue per (day of order, category).
WITH lines AS (SELECT DISTINCT ON (id) id, order_id, product_id, quantity FROM order_product)
SELECT CAST(o.time AS DATE) AS day, c.id AS category_id, c.name AS category,
       CAST(SUM(l.quantity) AS BIGINT) AS quantity, SUM(l.quantity * p.price) AS revenue
FROM lines l
JOIN shop_orders o ON o.id = l.order_id AND o.status = 'COMPLETE'
JOIN products p ON p.id = l.product_id
JOIN category_product cp ON cp.product_id = l.product_id
JOIN categories c ON c.id = cp.category_id
GROUP BY 1, 2, 3
