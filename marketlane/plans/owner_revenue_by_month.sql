-- Owner payout and residual of closed escrows per month opened.
WITH s AS (
  SELECT CAST(date_trunc('month', opened_at) AS DATE) AS month, amount_due AS p,
         CAST(floor(amount_due * 20 / 100) AS BIGINT) AS c FROM escrows WHERE closed
), t AS (SELECT month, p, c, CAST(floor((p - c) * 80 / 100) AS BIGINT) AS o FROM s)
SELECT month, COUNT(*) AS escrows, CAST(SUM(o) AS BIGINT) AS owner_total, CAST(SUM(p - c - o) AS BIGINT) AS residual_total
FROM t GROUP BY 1
