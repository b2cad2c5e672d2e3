-- Requests per action and hour, without rows more than an hour behind an earlier row.
WITH e AS (SELECT DISTINCT ON (seq) seq, ts, action FROM api_requests),
h AS (SELECT *, MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM e)
SELECT date_trunc('hour', ts) AS window_start, action, COUNT(*) AS requests
FROM h WHERE high IS NULL OR epoch_us(high - ts) <= 3600000000
GROUP BY 1, 2
