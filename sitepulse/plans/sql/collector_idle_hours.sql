WITH raw_hours AS (
  SELECT strftime(ts, '%Y-%m-%d_%H') AS hour FROM generate_series(TIMESTAMP '2025-05-01 00:00:00', TIMESTAMP '2025-05-31 23:00:00', INTERVAL 1 HOUR) t(ts)
),
resp_hours AS (
  SELECT strftime(ts, '%Y-%m-%d_%H') AS hour FROM generate_series(TIMESTAMP '2025-06-01 00:00:00', TIMESTAMP '2025-06-03 23:00:00', INTERVAL 1 HOUR) t(ts)
),
seen AS (
  SELECT hour FROM raw_pwr UNION SELECT hour FROM raw_weather UNION SELECT hour FROM raw_air UNION SELECT hour FROM raw_radiorate
  UNION SELECT hour FROM raw_inoutwater UNION SELECT hour FROM raw_wastewater UNION SELECT hour FROM raw_sukub
)
SELECT 'raw' AS zone, hour FROM raw_hours WHERE hour NOT IN (SELECT hour FROM seen)
UNION ALL
SELECT 'responses' AS zone, hour FROM resp_hours WHERE hour NOT IN (SELECT hour FROM responses)
