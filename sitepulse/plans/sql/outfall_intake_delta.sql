WITH w AS (
  SELECT r.plant, r.hour, string_split(r.water_label, '-') AS parts, CASE WHEN regexp_full_match(trim(r.obs_value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(r.obs_value, ' ') AS DOUBLE) END AS v
  FROM raw_inoutwater r JOIN feeds c ON c.kind = 'inoutwater' AND c.plant = r.plant
),
g AS (
  SELECT plant, hour, avg(v) FILTER (WHERE parts[1] = '취수구') AS intake_c, avg(v) FILTER (WHERE parts[1] = '배수구') AS outfall_c
  FROM w WHERE parts[2] = '수온' GROUP BY plant, hour
)
SELECT plant, hour, intake_c, outfall_c, outfall_c - intake_c AS delta_c FROM g
WHERE intake_c IS NOT NULL AND outfall_c IS NOT NULL
