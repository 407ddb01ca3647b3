WITH u AS (SELECT 'pwr' AS kind, plant, hour, idx, unit_label AS label, tag, obs_time, obs_value AS value FROM raw_pwr UNION ALL BY NAME SELECT 'weather' AS kind, plant, hour, idx, wx_label AS label, tag, obs_time, obs_value AS value FROM raw_weather UNION ALL BY NAME SELECT 'air' AS kind, plant, hour, idx, NULL AS label, tag, obs_time, grade AS value FROM raw_air UNION ALL BY NAME SELECT 'radiorate' AS kind, plant, hour, idx, post_label AS label, tag, obs_time, obs_value AS value FROM raw_radiorate UNION ALL BY NAME SELECT 'inoutwater' AS kind, plant, hour, idx, water_label AS label, tag, obs_time, obs_value AS value FROM raw_inoutwater UNION ALL BY NAME SELECT 'wastewater' AS kind, plant, hour, idx, outfall_label AS label, tag, obs_time, obs_value AS value FROM raw_wastewater),
t AS (SELECT *, CASE WHEN regexp_full_match(obs_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(obs_time, '%Y-%m-%d %H:%M') END AS ts, strptime(hour, '%Y-%m-%d_%H') AS hs FROM u)
SELECT kind, plant, hour, idx, obs_time, CAST(datediff('minute', ts, hs) AS BIGINT) AS lag_minutes
FROM t WHERE ts IS NOT NULL AND (datediff('minute', ts, hs) > 0 OR datediff('minute', ts, hs) <= -60)
