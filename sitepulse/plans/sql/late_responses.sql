WITH d AS (SELECT DISTINCT response_id, feed_id, hour, fetched_at FROM responses),
t AS (SELECT *, strptime(hour, '%Y-%m-%d_%H') AS hs FROM d)
SELECT response_id, feed_id, hour, fetched_at, CAST(floor(epoch(fetched_at - hs) / 60) AS BIGINT) AS delay_minutes
FROM t WHERE fetched_at >= hs + INTERVAL 60 MINUTE
