-- Orders in status CREATED, waiting for a courier.
SELECT id, email FROM shop_orders WHERE status = 'CREATED'
