-- Per month of ordering: orders per status, paid escrows, orders without escrow.
SELECT CAST(date_trunc('month', o.time) AS DATE) AS month, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE o.status = 'CREATED') AS created,
       COUNT(*) FILTER (WHERE o.status = 'PENDING') AS pending,
       COUNT(*) FILTER (WHERE o.status = 'COMPLETE') AS complete,
       COUNT(*) FILTER (WHERE e.paid) AS paid,
       COUNT(*) FILTER (WHERE e.contract IS NULL) AS no_escrow
FROM shop_orders o LEFT JOIN escrows e ON e.contract = o.contract
GROUP BY 1
