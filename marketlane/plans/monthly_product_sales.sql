-- Per (month of ordering, product): quantity sold and still waiting.
WITH lines AS (SELECT DISTINCT ON (id) id, order_id, product_id, quantity FROM order_product)
SELECT CAST(date_trunc('month', o.time) AS DATE) AS month, p.id AS product_id, p.name,
       CAST(SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity ELSE 0 END) AS BIGINT) AS sold,
       CAST(SUM(CASE WHEN o.status IN ('CREATED', 'PENDING') THEN l.quantity ELSE 0 END) AS BIGINT) AS waiting
FROM lines l
JOIN shop_orders o ON o.id = l.order_id
JOIN products p ON p.id = l.product_id
GROUP BY 1, 2, 3
