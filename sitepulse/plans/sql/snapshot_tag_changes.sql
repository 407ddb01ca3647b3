WITH u AS (SELECT 'pwr' AS kind, plant, hour, idx, unit_label AS label, tag, obs_time, obs_value AS value FROM raw_pwr UNION ALL BY NAME SELECT 'weather' AS kind, plant, hour, idx, wx_label AS label, tag, obs_time, obs_value AS value FROM raw_weather UNION ALL BY NAME SELECT 'air' AS kind, plant, hour, idx, NULL AS label, tag, obs_time, grade AS value FROM raw_air UNION ALL BY NAME SELECT 'radiorate' AS kind, plant, hour, idx, post_label AS label, tag, obs_time, obs_value AS value FROM raw_radiorate UNION ALL BY NAME SELECT 'inoutwater' AS kind, plant, hour, idx, water_label AS label, tag, obs_time, obs_value AS value FROM raw_inoutwater UNION ALL BY NAME SELECT 'wastewater' AS kind, plant, hour, idx, outfall_label AS label, tag, obs_time, obs_value AS value FROM raw_wastewater),
s AS (SELECT kind, plant, hour, list_sort(list_distinct(list(tag) FILTER (WHERE tag IS NOT NULL))) AS tags FROM u GROUP BY kind, plant, hour),
l AS (SELECT *, lag(hour) OVER w AS prev_hour, lag(tags) OVER w AS prev FROM s WINDOW w AS (PARTITION BY kind, plant ORDER BY hour))
SELECT kind, plant, hour, prev_hour,
       list_sort(list_filter(tags, lambda x: NOT list_contains(prev, x))) AS added,
       list_sort(list_filter(prev, lambda x: NOT list_contains(tags, x))) AS removed
FROM l WHERE prev_hour IS NOT NULL
  AND (len(list_filter(tags, lambda x: NOT list_contains(prev, x))) > 0 OR len(list_filter(prev, lambda x: NOT list_contains(tags, x))) > 0)
