-- One row per request: the JSON type of its body and the sorted keys of an object body.
WITH r AS (SELECT DISTINCT ON (seq) * FROM api_requests)
SELECT seq, ts, action, email, role,
  CASE WHEN body IS NULL THEN NULL
       WHEN NOT json_valid(body) THEN 'invalid'
       ELSE CASE json_type(body) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                 WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                 ELSE 'number' END END AS body_kind,
  CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN list_sort(list_distinct(json_keys(body))) END AS keys
FROM r
