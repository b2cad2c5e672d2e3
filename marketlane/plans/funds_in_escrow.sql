-- Escrows and money per lifecycle state.
SELECT CASE WHEN closed THEN 'closed' WHEN courier IS NOT NULL THEN 'in_delivery'
            WHEN paid THEN 'awaiting_courier' ELSE 'unpaid' END AS state,
       COUNT(*) AS escrows, CAST(SUM(amount_due) AS BIGINT) AS amount,
       CAST(COALESCE(SUM(amount_due) FILTER (WHERE paid AND NOT closed), 0) AS BIGINT) AS held
FROM escrows GROUP BY 1
