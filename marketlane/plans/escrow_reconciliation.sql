-- Disagreements between orders and escrows, joined by contract ignoring case.
WITH o AS (SELECT lower(contract) AS k, contract, id, status, price FROM shop_orders),
e AS (SELECT lower(contract) AS k, contract,
             CASE WHEN closed THEN 'COMPLETE' WHEN courier IS NOT NULL THEN 'PENDING' ELSE 'CREATED' END AS st,
             amount_due FROM escrows),
j AS (SELECT COALESCE(o.contract, e.contract) AS contract, o.id AS order_id, o.status AS order_status,
             e.st AS escrow_status, o.price, e.amount_due, o.k AS ok, e.k AS ek
      FROM o FULL JOIN e ON o.k = e.k)
SELECT contract, 'missing_escrow' AS issue, order_id, order_status, escrow_status FROM j WHERE ek IS NULL
UNION ALL SELECT contract, 'orphan_escrow', order_id, order_status, escrow_status FROM j WHERE ok IS NULL
UNION ALL SELECT contract, 'status_mismatch', order_id, order_status, escrow_status FROM j
  WHERE ok IS NOT NULL AND ek IS NOT NULL AND escrow_status <> order_status
UNION ALL SELECT contract, 'amount_mismatch', order_id, order_status, escrow_status FROM j
  WHERE ok IS NOT NULL AND ek IS NOT NULL AND amount_due <> CAST(ceil(price) AS BIGINT)
