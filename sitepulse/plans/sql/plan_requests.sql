WITH hours AS (
  SELECT strftime(ts, '%Y-%m-%d_%H') AS hour FROM generate_series(TIMESTAMP '2025-06-01 00:00:00', TIMESTAMP '2025-06-03 23:00:00', INTERVAL 1 HOUR) t(ts)
)
SELECT f.feed_id, f.source, f.kind, f.plant, f.plant_ord, f.carry, f.endpoint, h.hour FROM feeds f CROSS JOIN hours h
