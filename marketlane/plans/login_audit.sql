-- Login attempts classified; a success carries the lowest-id matching account's claims.
WITH r AS (SELECT DISTINCT ON (seq) * FROM api_requests WHERE action = 'login'),
b AS (
  SELECT seq, ts,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.email') = 'VARCHAR' THEN body ->> '$.email' END AS email,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.password') = 'VARCHAR' THEN body ->> '$.password' END AS password
  FROM r),
m AS (
  SELECT b.seq, MIN(a.id) AS id FROM b JOIN accounts a
    ON lower(a.email) = lower(b.email) AND a.password_digest = sha256(b.password)
  GROUP BY b.seq),
v AS (
  SELECT b.*, m.id,
    CASE WHEN b.email IS NULL OR b.email = '' THEN 'Field email is missing.'
         WHEN b.password IS NULL OR b.password = '' THEN 'Field password is missing.'
         WHEN length(b.email) > 256 OR NOT regexp_matches(b.email, '^\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,7}\b') THEN 'Invalid email.'
         WHEN m.id IS NULL THEN 'Invalid credentials.' END AS error
  FROM b LEFT JOIN m ON m.seq = b.seq)
SELECT v.seq, v.error,
  CASE WHEN v.error IS NULL THEN a.email END AS email,
  CASE WHEN v.error IS NULL THEN a.forename END AS forename,
  CASE WHEN v.error IS NULL THEN a.surname END AS surname,
  CASE WHEN v.error IS NULL THEN [a.user_type] END AS roles,
  CASE WHEN v.error IS NULL THEN v.ts + INTERVAL 3600 SECOND END AS expires_at
FROM v LEFT JOIN accounts a ON a.id = v.id
