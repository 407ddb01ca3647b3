WITH hourly AS (
  SELECT plant, plant_num, hour, avg(v) AS output_mw, count(*) AS rows
  FROM (
    SELECT r.plant, r.hour, string_split(r.unit_label, ' ') AS tok, CASE WHEN regexp_full_match(trim(r.obs_value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(r.obs_value, ' ') AS DOUBLE) END AS v
    FROM raw_pwr r JOIN feeds c ON c.kind = 'pwr' AND c.plant = r.plant
  ) t, LATERAL (SELECT CASE WHEN starts_with(tok[1], '신') THEN '신' || regexp_extract(tok[1], '[0-9]+', 0)
                            ELSE regexp_extract(tok[1], '[0-9]+', 0) END AS plant_num)
  WHERE tok[2] = '발전기' AND tok[3] = '출력'
  GROUP BY plant, plant_num, hour
)
SELECT plant, substr(hour, 1, 10) AS day, sum(output_mw) AS energy_mwh, count(output_mw) AS unit_hours,
       count(DISTINCT plant_num) AS units
FROM hourly GROUP BY plant, day
