WITH w AS (
  SELECT r.plant, regexp_extract(r.outfall_label, '-(.*?)(\(|$)', 1) AS type, substr(r.hour, 1, 10) AS day, CASE WHEN regexp_full_match(trim(r.obs_value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(r.obs_value, ' ') AS DOUBLE) END AS v
  FROM raw_wastewater r JOIN feeds c ON c.kind = 'wastewater' AND c.plant = r.plant
)
SELECT plant, type, day, count(*) AS n, min(v) AS min_value, max(v) AS max_value, avg(v) AS avg_value
FROM w WHERE v IS NOT NULL GROUP BY ALL
