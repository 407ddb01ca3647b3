WITH hourly AS (
  SELECT plant, plant_num, hour, avg(v) AS output_mw, count(*) AS rows
  FROM (
    SELECT r.plant, r.hour, string_split(r.unit_label, ' ') AS tok, CASE WHEN regexp_full_match(trim(r.obs_value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(r.obs_value, ' ') AS DOUBLE) END AS v
    FROM raw_pwr r JOIN feeds c ON c.kind = 'pwr' AND c.plant = r.plant
  ) t, LATERAL (SELECT CASE WHEN starts_with(tok[1], '신') THEN '신' || regexp_extract(tok[1], '[0-9]+', 0)
                            ELSE regexp_extract(tok[1], '[0-9]+', 0) END AS plant_num)
  WHERE tok[2] = '발전기' AND tok[3] = '출력'
  GROUP BY plant, plant_num, hour
),
thermal AS (
  SELECT plant, plant_num, hour, avg(v) AS thermal_mw, count(*) AS rows
  FROM (
    SELECT r.plant, r.hour, string_split(r.unit_label, ' ') AS tok, CASE WHEN regexp_full_match(trim(r.obs_value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(r.obs_value, ' ') AS DOUBLE) END AS v
    FROM raw_pwr r JOIN feeds c ON c.kind = 'pwr' AND c.plant = r.plant
  ) t, LATERAL (SELECT CASE WHEN starts_with(tok[1], '신') THEN '신' || regexp_extract(tok[1], '[0-9]+', 0)
                            ELSE regexp_extract(tok[1], '[0-9]+', 0) END AS plant_num)
  WHERE tok[2] = '원자로' AND tok[3] = '열출력'
  GROUP BY plant, plant_num, hour
),
w AS (
  SELECT r.plant, r.hour, string_split(r.water_label, '-') AS parts, CASE WHEN regexp_full_match(trim(r.obs_value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(r.obs_value, ' ') AS DOUBLE) END AS v
  FROM raw_inoutwater r JOIN feeds c ON c.kind = 'inoutwater' AND c.plant = r.plant
),
g AS (
  SELECT plant, hour, avg(v) FILTER (WHERE parts[1] = '취수구') AS intake_c, avg(v) FILTER (WHERE parts[1] = '배수구') AS outfall_c
  FROM w WHERE parts[2] = '수온' GROUP BY plant, hour
),
water AS (SELECT plant, hour, intake_c FROM g WHERE intake_c IS NOT NULL AND outfall_c IS NOT NULL)
SELECT o.plant, o.plant_num, o.hour[1:10] AS day, count(*) AS hours, 100 * sum(o.output_mw) / sum(t.thermal_mw) AS efficiency_pct, avg(w.intake_c) AS intake_c
FROM hourly o JOIN thermal t ON t.plant = o.plant AND t.plant_num = o.plant_num AND t.hour = o.hour
LEFT JOIN water w ON w.plant = o.plant AND w.hour = o.hour
WHERE o.output_mw > 0 AND t.thermal_mw > 0
GROUP BY o.plant, o.plant_num, day
