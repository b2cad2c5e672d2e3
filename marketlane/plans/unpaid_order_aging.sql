-- CREATED orders with an unpaid escrow, bucketed by whole days of age at 2027-01-01.
WITH aged AS (
  SELECT e.amount_due,
         floor(epoch_us(TIMESTAMP '2027-01-01 00:00:00' - o.time) / 86400000000.0) AS age
  FROM shop_orders o JOIN escrows e ON e.contract = o.contract AND NOT e.paid
  WHERE o.status = 'CREATED' AND o.time <= TIMESTAMP '2027-01-01 00:00:00'
)
SELECT CASE WHEN age <= 1 THEN '0-1' WHEN age <= 7 THEN '2-7' WHEN age <= 30 THEN '8-30'
            WHEN age <= 90 THEN '31-90' ELSE '91+' END AS bucket,
       COUNT(*) AS orders, CAST(SUM(amount_due) AS BIGINT) AS amount_due
FROM aged GROUP BY 1
