SELECT 'pwr' AS kind, plant, hour, tag, count(*) AS copies, min(TRY_CAST(idx AS BIGINT)) AS first_idx FROM raw_pwr GROUP BY plant, hour, unit_label, tag, obs_time, obs_value HAVING count(*) > 1
UNION ALL
SELECT 'weather' AS kind, plant, hour, tag, count(*) AS copies, min(TRY_CAST(idx AS BIGINT)) AS first_idx FROM raw_weather GROUP BY plant, hour, wx_label, tag, obs_time, obs_value HAVING count(*) > 1
UNION ALL
SELECT 'air' AS kind, plant, hour, tag, count(*) AS copies, min(TRY_CAST(idx AS BIGINT)) AS first_idx FROM raw_air GROUP BY plant, hour, tag, obs_time, grade HAVING count(*) > 1
UNION ALL
SELECT 'radiorate' AS kind, plant, hour, tag, count(*) AS copies, min(TRY_CAST(idx AS BIGINT)) AS first_idx FROM raw_radiorate GROUP BY plant, hour, post_label, tag, obs_time, obs_value HAVING count(*) > 1
UNION ALL
SELECT 'inoutwater' AS kind, plant, hour, tag, count(*) AS copies, min(TRY_CAST(idx AS BIGINT)) AS first_idx FROM raw_inoutwater GROUP BY plant, hour, water_label, tag, obs_time, obs_value HAVING count(*) > 1
UNION ALL
SELECT 'wastewater' AS kind, plant, hour, tag, count(*) AS copies, min(TRY_CAST(idx AS BIGINT)) AS first_idx FROM raw_wastewater GROUP BY plant, hour, outfall_label, tag, obs_time, obs_value HAVING count(*) > 1
