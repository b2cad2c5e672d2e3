-- Per lower-cased courier: closed deliveries, amounts and courier payout.
SELECT lower(courier) AS courier, COUNT(*) AS deliveries, CAST(SUM(amount_due) AS BIGINT) AS amount_total,
       CAST(SUM(floor(amount_due * 20 / 100)) AS BIGINT) AS courier_total
FROM escrows WHERE closed AND courier IS NOT NULL GROUP BY 1
