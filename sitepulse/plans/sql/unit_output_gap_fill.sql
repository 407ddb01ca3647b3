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
p AS (SELECT plant, plant_num, CAST(epoch(strptime(hour, '%Y-%m-%d_%H')) / 3600 AS BIGINT) AS hn, output_mw FROM hourly WHERE output_mw IS NOT NULL),
span AS (SELECT plant, plant_num, min(hn) AS lo, max(hn) AS hi FROM p GROUP BY ALL),
g AS (SELECT plant, plant_num, unnest(range(lo, hi + 1)) AS hn FROM span),
j AS (SELECT g.plant, g.plant_num, g.hn, p.output_mw FROM g LEFT JOIN p USING (plant, plant_num, hn)),
k AS (
  SELECT *,
    max(CASE WHEN output_mw IS NOT NULL THEN hn END) OVER (PARTITION BY plant, plant_num ORDER BY hn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ph,
    min(CASE WHEN output_mw IS NOT NULL THEN hn END) OVER (PARTITION BY plant, plant_num ORDER BY hn ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nh
  FROM j
)
SELECT k.plant, k.plant_num, strftime(make_timestamp(CAST(k.hn AS BIGINT) * 3600000000), '%Y-%m-%d_%H') AS hour,
       CASE WHEN k.output_mw IS NOT NULL THEN k.output_mw
            ELSE a.output_mw + (b.output_mw - a.output_mw) * (k.hn - k.ph) / (k.nh - k.ph) END AS output_mw,
       k.output_mw IS NULL AS filled
FROM k LEFT JOIN p a ON a.plant = k.plant AND a.plant_num = k.plant_num AND a.hn = k.ph
       LEFT JOIN p b ON b.plant = k.plant AND b.plant_num = k.plant_num AND b.hn = k.nh
