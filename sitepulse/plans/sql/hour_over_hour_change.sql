WITH k AS (
  SELECT kind, plant, tag, hour, CAST(epoch(strptime(hour, '%Y-%m-%d_%H')) / 3600 AS BIGINT) AS hn, arg_min_null(CASE WHEN regexp_full_match(trim(obs_value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(obs_value, ' ') AS DOUBLE) END, (TRY_CAST(idx AS BIGINT), idx)) AS value
  FROM (SELECT 'pwr' AS kind, plant, tag, hour, idx, obs_value FROM raw_pwr UNION ALL SELECT 'weather' AS kind, plant, tag, hour, idx, obs_value FROM raw_weather UNION ALL SELECT 'radiorate' AS kind, plant, tag, hour, idx, obs_value FROM raw_radiorate UNION ALL SELECT 'inoutwater' AS kind, plant, tag, hour, idx, obs_value FROM raw_inoutwater UNION ALL SELECT 'wastewater' AS kind, plant, tag, hour, idx, obs_value FROM raw_wastewater) u WHERE tag IS NOT NULL GROUP BY kind, plant, tag, hour
)
SELECT a.kind, a.plant, a.tag, a.hour, a.value, b.value AS prev_value, a.value - b.value AS delta
FROM k a LEFT JOIN k b ON b.kind = a.kind AND b.plant = a.plant AND b.tag = a.tag AND b.hn = a.hn - 1
