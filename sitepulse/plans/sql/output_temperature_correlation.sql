WITH hourly AS (
  SELECT plant, plant_num, hour, avg(v) AS output_mw, count(*) AS rows
  FROM (
    SELECT r.plant, r.hour, string_split(r.unit_label, ' ') AS tok, CASE WHEN regexp_full_match(trim(r.obs_value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(r.obs_value, ' ') AS DOUBLE) END AS v
    FROM raw_pwr r JOIN feeds c ON c.kind = 'pwr' AND c.plant = r.plant
  ) t, LATERAL (SELECT CASE WHEN starts_with(tok[1], '신') THEN '신' || regexp_extract(tok[1], '[0-9]+', 0)
                            ELSE regexp_extract(tok[1], '[0-9]+', 0) END AS plant_num)
  WHERE tok[2] = '발전기' AND tok[3] = '출력'
  GROUP BY plant, plant_num, hour
), temps AS (
  SELECT w.plant, w.hour,
    arg_min_null(CASE WHEN w.wx_label = '기온(℃)' THEN CASE WHEN regexp_full_match(trim(w.obs_value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(w.obs_value, ' ') AS DOUBLE) END END, CASE WHEN w.wx_label = '기온(℃)' THEN TRY_CAST(w.idx AS BIGINT) END) AS temp_c
  FROM raw_weather w JOIN feeds c ON c.kind = 'weather' AND c.plant = w.plant
  GROUP BY w.plant, w.hour
),
s AS (SELECT plant, hour, sum(output_mw) AS site_mw FROM hourly GROUP BY ALL HAVING count(output_mw) > 0),
p AS (SELECT s.plant, s.site_mw, v.temp_c FROM s JOIN temps v USING (plant, hour) WHERE v.temp_c IS NOT NULL AND s.site_mw IS NOT NULL)
SELECT plant, count(*) AS n,
       CASE WHEN count(*) >= 3 AND stddev_pop(site_mw) > 0 AND stddev_pop(temp_c) > 0 THEN corr(site_mw, temp_c) END AS r
FROM p GROUP BY plant
