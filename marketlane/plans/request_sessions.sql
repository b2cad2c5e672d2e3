-- Per caller, sessions of requests split where the gap exceeds 30 minutes.
WITH rows AS (
  SELECT lower(email) AS caller, ts, action FROM (SELECT DISTINCT ON (seq) * FROM api_requests) WHERE email IS NOT NULL
  UNION ALL
  SELECT lower(email), ts, action FROM (SELECT DISTINCT ON (seq) * FROM order_events) WHERE email IS NOT NULL),
g AS (SELECT *, CASE WHEN LAG(ts) OVER (PARTITION BY caller ORDER BY ts) IS NULL
                       OR ts - LAG(ts) OVER (PARTITION BY caller ORDER BY ts) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk FROM rows),
s AS (SELECT *, SUM(brk) OVER (PARTITION BY caller ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT caller, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS requests, COUNT(DISTINCT action) AS actions
FROM s GROUP BY caller, sid
