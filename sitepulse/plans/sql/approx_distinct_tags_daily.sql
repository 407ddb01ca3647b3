WITH u AS (SELECT 'pwr' AS kind, plant, hour, idx, unit_label AS label, tag, obs_time, obs_value AS value FROM raw_pwr UNION ALL BY NAME SELECT 'weather' AS kind, plant, hour, idx, wx_label AS label, tag, obs_time, obs_value AS value FROM raw_weather UNION ALL BY NAME SELECT 'air' AS kind, plant, hour, idx, NULL AS label, tag, obs_time, grade AS value FROM raw_air UNION ALL BY NAME SELECT 'radiorate' AS kind, plant, hour, idx, post_label AS label, tag, obs_time, obs_value AS value FROM raw_radiorate UNION ALL BY NAME SELECT 'inoutwater' AS kind, plant, hour, idx, water_label AS label, tag, obs_time, obs_value AS value FROM raw_inoutwater UNION ALL BY NAME SELECT 'wastewater' AS kind, plant, hour, idx, outfall_label AS label, tag, obs_time, obs_value AS value FROM raw_wastewater)
SELECT kind, substr(hour, 1, 10) AS day, count(DISTINCT (plant, tag)) AS tags_est FROM u WHERE tag IS NOT NULL GROUP BY kind, day
