-- Deletion verdicts: the n-th request for an email removes its n-th account by id.
WITH r AS (SELECT DISTINCT ON (seq) * FROM api_requests WHERE action = 'delete'),
d AS (SELECT seq, lower(email) AS k, ROW_NUMBER() OVER (PARTITION BY lower(email) ORDER BY seq) AS n FROM r WHERE email IS NOT NULL),
a AS (SELECT id, lower(email) AS k, ROW_NUMBER() OVER (PARTITION BY lower(email) ORDER BY id) AS n FROM accounts)
SELECT r.seq,
  CASE WHEN r.email IS NULL THEN 'Missing Authorization Header' WHEN a.id IS NULL THEN 'Unknown user.' END AS error,
  a.id AS deleted_id
FROM r LEFT JOIN d ON d.seq = r.seq LEFT JOIN a ON a.k = d.k AND a.n = d.n
