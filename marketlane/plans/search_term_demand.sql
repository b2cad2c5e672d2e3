-- Per trimmed, lower-cased product-name search term: requests and distinct customers.
WITH r AS (SELECT DISTINCT ON (seq) * FROM api_requests WHERE action = 'search'),
t AS (SELECT lower(trim(body ->> '$.name')) AS term, email FROM r
      WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.name') = 'VARCHAR')
SELECT term, COUNT(*) AS requests, COUNT(DISTINCT lower(email)) AS customers FROM t GROUP BY term
