WITH cat AS (SELECT plant, plant_ord FROM feeds WHERE kind = 'weather' AND plant IS NOT NULL)
SELECT CAST(row_number() OVER (PARTITION BY hour ORDER BY plant_ord, TRY_CAST(idx AS BIGINT), idx) - 1 AS BIGINT) AS id,
       wx_label AS type, tag AS name_eng, obs_time AS time, obs_value AS value, plant, hour
FROM raw_weather JOIN cat USING (plant)
