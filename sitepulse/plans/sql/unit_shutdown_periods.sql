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
known AS (
  SELECT *, sum(CASE WHEN output_mw <> 0 THEN 1 ELSE 0 END) OVER w AS run, lead(hour) OVER w AS next_hour
  FROM hourly WHERE output_mw IS NOT NULL WINDOW w AS (PARTITION BY plant, plant_num ORDER BY hour)
),
usual AS (SELECT plant, plant_num, avg(output_mw) AS mw FROM hourly WHERE output_mw > 0 GROUP BY ALL),
periods AS (
  SELECT plant, plant_num, min(hour) AS start_hour, max(hour) AS end_hour, arg_max_null(next_hour, hour) AS back_hour
  FROM known WHERE output_mw = 0 GROUP BY plant, plant_num, run
),
timed AS (
  SELECT *, CAST(date_diff('hour', strptime(start_hour, '%Y-%m-%d_%H'), strptime(end_hour, '%Y-%m-%d_%H')) + 1 AS BIGINT) AS hours FROM periods
)
SELECT p.plant, p.plant_num, start_hour, end_hour, hours, back_hour, hours * u.mw AS lost_mwh
FROM timed p LEFT JOIN usual u ON u.plant = p.plant AND u.plant_num = p.plant_num
