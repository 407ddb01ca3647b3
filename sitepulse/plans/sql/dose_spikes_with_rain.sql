WITH k AS (
  SELECT plant, tag, hour, CAST(epoch(strptime(hour, '%Y-%m-%d_%H')) / 3600 AS BIGINT) AS hn,
         arg_min_null(CASE WHEN regexp_full_match(trim(obs_value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(obs_value, ' ') AS DOUBLE) END, (TRY_CAST(idx AS BIGINT), idx)) AS value
  FROM raw_radiorate WHERE tag IS NOT NULL GROUP BY plant, tag, hour
),
b AS (
  SELECT *, median(value) OVER w AS baseline, count(value) OVER w AS pts
  FROM k WINDOW w AS (PARTITION BY plant, tag ORDER BY hn RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
),
spikes AS (
  SELECT plant, tag, hour, value, baseline, value / baseline AS ratio
  FROM b WHERE value IS NOT NULL AND pts >= 12 AND baseline > 0 AND value > 3 * baseline
),
weather AS (
  SELECT w.plant, w.hour, arg_min_null(CASE WHEN w.wx_label = '강수량(mm)' THEN CASE WHEN regexp_full_match(trim(w.obs_value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(w.obs_value, ' ') AS DOUBLE) END END, CASE WHEN w.wx_label = '강수량(mm)' THEN (TRY_CAST(w.idx AS BIGINT), w.idx) END) AS rain_mm
  FROM raw_weather w JOIN feeds c ON c.kind = 'weather' AND c.plant = w.plant
  GROUP BY w.plant, w.hour
)
SELECT plant, tag, hour, value, ratio,
  (SELECT sum(rain_mm) FROM weather w
   WHERE w.plant = s.plant AND date_diff('hour', strptime(w.hour, '%Y-%m-%d_%H'), strptime(s.hour, '%Y-%m-%d_%H')) BETWEEN 0 AND 2) AS rain_mm,
  count(*) OVER (PARTITION BY plant, hour) AS posts
FROM spikes s
