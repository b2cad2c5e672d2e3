-- Failed-credential logins completing five failures of one email within ten minutes.
WITH r AS (SELECT DISTINCT ON (seq) * FROM api_requests WHERE action = 'login'),
b AS (
  SELECT seq, ts,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.email') = 'VARCHAR' THEN body ->> '$.email' END AS email,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.password') = 'VARCHAR' THEN body ->> '$.password' END AS password
  FROM r),
f AS (
  SELECT b.seq, b.ts, lower(trim(b.email)) AS email_key FROM b
  WHERE b.email <> '' AND b.password <> '' AND length(b.email) <= 256
    AND regexp_matches(b.email, '^\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,7}\b')
    AND NOT EXISTS (SELECT 1 FROM accounts a WHERE lower(a.email) = lower(b.email) AND a.password_digest = sha256(b.password))),
c AS (SELECT f.seq, f.email_key, f.ts, (SELECT COUNT(*) FROM f g WHERE g.email_key = f.email_key
        AND g.ts > f.ts - INTERVAL 10 MINUTE AND g.ts <= f.ts) AS failures_in_window FROM f)
SELECT * FROM c WHERE failures_in_window >= 5
