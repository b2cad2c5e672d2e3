-- Registration verdicts: field, email and password rules, then first claim per email wins.
WITH r AS (SELECT DISTINCT ON (seq) * FROM api_requests WHERE action IN ('register_customer', 'register_courier')),
b AS (
  SELECT seq, action,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.forename') = 'VARCHAR' THEN body ->> '$.forename' END AS forename,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.surname') = 'VARCHAR' THEN body ->> '$.surname' END AS surname,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.email') = 'VARCHAR' THEN body ->> '$.email' END AS email,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.password') = 'VARCHAR' THEN body ->> '$.password' END AS password
  FROM r),
s AS (
  SELECT *, CASE
    WHEN forename IS NULL OR forename = '' THEN 'Field forename is missing.'
    WHEN surname IS NULL OR surname = '' THEN 'Field surname is missing.'
    WHEN email IS NULL OR email = '' THEN 'Field email is missing.'
    WHEN password IS NULL OR password = '' THEN 'Field password is missing.'
    WHEN length(email) > 256 OR NOT regexp_matches(email, '^\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,7}\b') THEN 'Invalid email.'
    WHEN length(password) < 8 OR length(password) > 256 THEN 'Invalid password.' END AS static_error
  FROM b),
k AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY lower(email) ORDER BY seq) AS n FROM s WHERE static_error IS NULL),
v AS (
  SELECT s.seq, s.action, COALESCE(s.static_error,
    CASE WHEN k.n > 1 OR EXISTS (SELECT 1 FROM accounts a WHERE lower(a.email) = lower(s.email)) THEN 'Email already exists.' END) AS error
  FROM s LEFT JOIN k ON k.seq = s.seq)
SELECT seq, error, error IS NULL AS accepted,
  CASE action WHEN 'register_customer' THEN 'customer' ELSE 'courier' END AS role,
  CASE WHEN error IS NULL THEN (SELECT MAX(id) FROM accounts) + ROW_NUMBER() OVER (PARTITION BY error IS NULL ORDER BY seq) END AS account_id
FROM v
