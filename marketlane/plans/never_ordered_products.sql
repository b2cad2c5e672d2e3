-- Products whose id is on no order line.
SELECT id, name, price FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_product l WHERE l.product_id = p.id)
