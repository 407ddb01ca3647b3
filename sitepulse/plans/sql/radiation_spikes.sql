WITH k AS (
  SELECT plant, tag, hour, CAST(epoch(strptime(hour, '%Y-%m-%d_%H')) / 3600 AS BIGINT) AS hn,
         arg_min_null(CASE WHEN regexp_full_match(trim(obs_value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(obs_value, ' ') AS DOUBLE) END, (TRY_CAST(idx AS BIGINT), idx)) AS value
  FROM raw_radiorate WHERE tag IS NOT NULL GROUP BY plant, tag, hour
),
b AS (
  SELECT *, median(value) OVER w AS baseline, count(value) OVER w AS pts
  FROM k WINDOW w AS (PARTITION BY plant, tag ORDER BY hn RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT plant, tag, hour, value, baseline, value / baseline AS ratio
FROM b WHERE value IS NOT NULL AND pts >= 12 AND baseline > 0 AND value > 3 * baseline
