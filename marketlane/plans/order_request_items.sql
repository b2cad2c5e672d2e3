-- Basket elements of order requests with their id and quantity as compact JSON text.
WITH r AS (SELECT DISTINCT ON (seq) seq, body FROM api_requests WHERE action = 'order'),
v AS (SELECT seq, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM r),
b AS (SELECT seq, j -> '$.requests' AS basket FROM v
      WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.requests') = 'ARRAY'),
i AS (SELECT seq, CAST(g.i - 1 AS INTEGER) AS pos, json_extract(basket, '$[' || (g.i - 1) || ']') AS item
      FROM b, generate_series(1, CAST(json_array_length(basket) AS BIGINT)) AS g(i))
SELECT seq, pos,
  CASE WHEN json_type(item) = 'OBJECT' THEN CAST(json_extract(item, '$.id') AS VARCHAR) END AS id_json,
  CASE WHEN json_type(item) = 'OBJECT' THEN CAST(json_extract(item, '$.quantity') AS VARCHAR) END AS quantity_json
FROM i
