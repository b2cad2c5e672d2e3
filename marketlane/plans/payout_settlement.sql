-- Courier share, owner share and residual of every closed escrow.
WITH s AS (
  SELECT contract, courier, amount_due, CAST(floor(amount_due * 20 / 100) AS BIGINT) AS c FROM escrows WHERE closed
)
SELECT s.contract, o.id AS order_id, s.courier, s.amount_due, s.c AS courier_share,
       CAST(floor((s.amount_due - s.c) * 80 / 100) AS BIGINT) AS owner_share,
       s.amount_due - s.c - CAST(floor((s.amount_due - s.c) * 80 / 100) AS BIGINT) AS residual
FROM s LEFT JOIN shop_orders o ON o.contract = s.contract
