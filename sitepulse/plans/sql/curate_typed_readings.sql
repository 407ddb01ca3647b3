WITH u AS (
  SELECT 'pwr' AS kind, r.*, c.plant_ord FROM raw_pwr r JOIN feeds c ON c.kind = 'pwr' AND c.plant = r.plant
  UNION ALL BY NAME SELECT 'weather' AS kind, r.*, c.plant_ord FROM raw_weather r JOIN feeds c ON c.kind = 'weather' AND c.plant = r.plant
  UNION ALL BY NAME SELECT 'radiorate' AS kind, r.*, c.plant_ord FROM raw_radiorate r JOIN feeds c ON c.kind = 'radiorate' AND c.plant = r.plant
  UNION ALL BY NAME SELECT 'inoutwater' AS kind, r.*, c.plant_ord FROM raw_inoutwater r JOIN feeds c ON c.kind = 'inoutwater' AND c.plant = r.plant
  UNION ALL BY NAME SELECT 'wastewater' AS kind, r.*, c.plant_ord FROM raw_wastewater r JOIN feeds c ON c.kind = 'wastewater' AND c.plant = r.plant
)
SELECT kind,
       CAST(row_number() OVER (PARTITION BY kind, hour ORDER BY plant_ord, TRY_CAST(idx AS BIGINT), idx) - 1 AS BIGINT) AS id,
       tag AS name_eng,
       CASE WHEN regexp_full_match(obs_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
            THEN try_strptime(obs_time, '%Y-%m-%d %H:%M') END AS time,
       CASE WHEN regexp_full_match(trim(obs_value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(trim(obs_value, ' ') AS DOUBLE) END AS value,
       plant, hour
FROM u
