-- Events behind the newest earlier event (by seq), with the lag in seconds.
WITH e AS (SELECT DISTINCT ON (seq) seq, ts, action FROM order_events),
h AS (SELECT *, MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM e)
SELECT seq, ts, action, epoch_us(high - ts) / 1000000.0 AS lag_seconds FROM h WHERE ts < high
