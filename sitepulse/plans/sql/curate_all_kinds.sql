WITH u AS (
  SELECT 'pwr' AS kind, plant, hour FROM raw_pwr UNION ALL SELECT 'weather', plant, hour FROM raw_weather
  UNION ALL SELECT 'air', plant, hour FROM raw_air UNION ALL SELECT 'radiorate', plant, hour FROM raw_radiorate
  UNION ALL SELECT 'inoutwater', plant, hour FROM raw_inoutwater UNION ALL SELECT 'wastewater', plant, hour FROM raw_wastewater
),
cat AS (SELECT kind, plant FROM feeds WHERE plant IS NOT NULL),
n AS (SELECT kind, count(*) AS feeds FROM cat GROUP BY kind)
SELECT u.kind, u.hour, count(*) AS rows, count(DISTINCT u.plant) AS plants,
       CAST(any_value(n.feeds) - count(DISTINCT u.plant) AS BIGINT) AS missing_feeds
FROM u JOIN cat USING (kind, plant) JOIN n USING (kind)
GROUP BY u.kind, u.hour
