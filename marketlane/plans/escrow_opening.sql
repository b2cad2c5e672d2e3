-- Escrows opened for accepted order requests: payer address, amount due, unpaid unless 0 due.
WITH r AS (SELECT DISTINCT ON (seq) seq, body FROM api_requests WHERE action = 'order'),
v AS (SELECT seq, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM r),
b AS (SELECT seq,
        COALESCE(json_type(j) = 'OBJECT' AND json_type(j, '$.requests') = 'ARRAY', false) AS has_basket,
        CASE WHEN json_type(j) = 'OBJECT' THEN j END AS obj
      FROM v),
i AS (SELECT seq, g.i - 1 AS pos, json_extract(obj, '$.requests[' || (g.i - 1) || ']') AS item
      FROM b, generate_series(1, CAST(json_array_length(obj -> '$.requests') AS BIGINT)) AS g(i) WHERE has_basket),
t AS (SELECT seq, pos,
        json_type(item) = 'OBJECT' AND json_type(item, '$.id') IS NOT NULL AS has_id,
        json_type(item) = 'OBJECT' AND json_type(item, '$.quantity') IS NOT NULL AS has_q,
        CASE WHEN json_type(item) = 'OBJECT' AND json_type(item, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(item ->> '$.id' AS BIGINT) END AS id,
        CASE WHEN json_type(item) = 'OBJECT' AND json_type(item, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(item ->> '$.quantity' AS BIGINT) END AS q
      FROM i),
e AS (SELECT seq, pos, CASE
        WHEN NOT has_id THEN 'Product id is missing'
        WHEN NOT has_q THEN 'Product quantity is missing'
        WHEN id IS NULL OR id < 1 THEN 'Invalid product id'
        WHEN q IS NULL OR q < 1 THEN 'Invalid product quantity'
        WHEN id NOT IN (SELECT id FROM products) THEN 'Invalid product' END || ' for request number ' || pos || '.' AS error
      FROM t),
fe AS (SELECT seq, arg_min(error, pos) AS error FROM e WHERE error IS NOT NULL GROUP BY seq),
ver AS (SELECT b.seq, CASE
  WHEN NOT b.has_basket THEN 'Field requests is missing.'
  WHEN fe.error IS NOT NULL THEN fe.error
  WHEN json_type(b.obj, '$.address') IS NULL OR (json_type(b.obj, '$.address') = 'VARCHAR' AND b.obj ->> '$.address' = '') THEN 'Field address is missing.'
  WHEN json_type(b.obj, '$.address') <> 'VARCHAR' OR NOT regexp_full_match(b.obj ->> '$.address', '(0[xX])?[0-9a-fA-F]{40}') THEN 'Invalid address.'
  END AS error
FROM b LEFT JOIN fe ON fe.seq = b.seq),
auth AS (
  SELECT r0.seq, CASE WHEN r0.role IS DISTINCT FROM 'customer' OR r0.email IS NULL
                      THEN 'Missing Authorization Header' ELSE ver.error END AS error
  FROM (SELECT DISTINCT ON (seq) seq, role, email FROM api_requests WHERE action = 'order') r0
  JOIN ver ON ver.seq = r0.seq),
totals AS (
  SELECT t.seq, SUM(CAST(t.q AS DECIMAL(18,0)) * CAST(p.price AS DECIMAL(18,10))) AS total
  FROM t JOIN products p ON p.id = t.id GROUP BY t.seq),
acc AS (
  SELECT a.seq, (SELECT MAX(id) FROM shop_orders) + ROW_NUMBER() OVER (ORDER BY a.seq) AS order_id,
         CAST(round(COALESCE(tt.total, 0), 6) AS DECIMAL(38,6)) AS price
  FROM auth a LEFT JOIN totals tt ON tt.seq = a.seq WHERE a.error IS NULL)
SELECT acc.order_id,
  CASE WHEN lower(b.obj ->> '$.address') LIKE '0x%' THEN lower(b.obj ->> '$.address')
       ELSE '0x' || lower(b.obj ->> '$.address') END AS customer,
  CAST(ceil(acc.price) AS BIGINT) AS amount_due, ceil(acc.price) = 0 AS paid,
  CAST(NULL AS VARCHAR) AS courier, false AS closed
FROM acc JOIN b ON b.seq = acc.seq
