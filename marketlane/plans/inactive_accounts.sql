-- Customers and couriers never seen on an order or as a request's caller.
SELECT id, email, user_type FROM accounts a
WHERE user_type IN ('customer', 'courier')
  AND lower(email) NOT IN (SELECT lower(email) FROM shop_orders WHERE email IS NOT NULL)
  AND lower(email) NOT IN (SELECT lower(email) FROM api_requests WHERE email IS NOT NULL)
  AND lower(email) NOT IN (SELECT lower(email) FROM order_events WHERE email IS NOT NULL)
