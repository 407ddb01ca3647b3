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
t AS (SELECT plant, hour AS temp_hour, CAST(epoch(strptime(hour, '%Y-%m-%d_%H')) / 3600 AS BIGINT) AS th, temp_c FROM temps WHERE temp_c IS NOT NULL),
u AS (SELECT *, CAST(epoch(strptime(hour, '%Y-%m-%d_%H')) / 3600 AS BIGINT) AS hn FROM hourly)
SELECT u.plant, u.plant_num, u.hour, u.output_mw,
       arg_max_null(t.temp_hour, t.th) AS temp_hour, arg_max_null(t.temp_c, t.th) AS temp_c
FROM u LEFT JOIN t ON t.plant = u.plant AND t.th BETWEEN u.hn - 6 AND u.hn
GROUP BY u.plant, u.plant_num, u.hour, u.output_mw
