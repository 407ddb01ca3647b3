WITH u AS (SELECT 'pwr' AS kind, plant, hour, idx, unit_label AS label, tag, obs_time, obs_value AS value FROM raw_pwr UNION ALL BY NAME SELECT 'weather' AS kind, plant, hour, idx, wx_label AS label, tag, obs_time, obs_value AS value FROM raw_weather UNION ALL BY NAME SELECT 'air' AS kind, plant, hour, idx, NULL AS label, tag, obs_time, grade AS value FROM raw_air UNION ALL BY NAME SELECT 'radiorate' AS kind, plant, hour, idx, post_label AS label, tag, obs_time, obs_value AS value FROM raw_radiorate UNION ALL BY NAME SELECT 'inoutwater' AS kind, plant, hour, idx, water_label AS label, tag, obs_time, obs_value AS value FROM raw_inoutwater UNION ALL BY NAME SELECT 'wastewater' AS kind, plant, hour, idx, outfall_label AS label, tag, obs_time, obs_value AS value FROM raw_wastewater),
p AS (
  SELECT kind, plant, label, string_split(label, ' ') AS tok, string_split(label, '-') AS parts FROM u
  WHERE kind IN ('pwr', 'radiorate', 'inoutwater', 'wastewater')
)
SELECT kind, label, count(*) AS rows, count(DISTINCT plant) AS plants FROM p
WHERE label IS NULL
   OR (kind = 'pwr' AND ((CASE WHEN starts_with(tok[1], '신') THEN '신' || regexp_extract(tok[1], '[0-9]+', 0)
                              ELSE regexp_extract(tok[1], '[0-9]+', 0) END) = '' OR tok[2] IS NULL OR tok[3] IS NULL OR len(tok) > 3))
   OR (kind = 'radiorate' AND regexp_extract(label, 'ERMS-(.*)\(MS-[0-9]+\)', 1) = '')
   OR (kind = 'inoutwater' AND (parts[2] IS NULL OR len(parts) > 2))
   OR (kind = 'wastewater' AND regexp_extract(label, '-(.*?)(\(|$)', 1) = '')
GROUP BY kind, label
