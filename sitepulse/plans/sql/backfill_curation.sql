WITH u AS (
  SELECT 'pwr' AS kind, plant, hour FROM raw_pwr UNION ALL SELECT 'weather', plant, hour FROM raw_weather
  UNION ALL SELECT 'air', plant, hour FROM raw_air UNION ALL SELECT 'radiorate', plant, hour FROM raw_radiorate
  UNION ALL SELECT 'inoutwater', plant, hour FROM raw_inoutwater UNION ALL SELECT 'wastewater', plant, hour FROM raw_wastewater
)
SELECT u.kind, u.hour, count(*) AS rows
FROM u JOIN feeds f ON f.kind = u.kind AND f.plant = u.plant
WHERE u.hour BETWEEN '2025-05-10_00' AND '2025-05-12_23'
GROUP BY u.kind, u.hour
