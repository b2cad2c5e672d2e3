-- Pairs of existing products on at least five common existing orders.
WITH b AS (SELECT DISTINCT l.order_id, l.product_id FROM order_product l
           JOIN shop_orders o ON o.id = l.order_id JOIN products p ON p.id = l.product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 5
