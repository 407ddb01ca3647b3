WITH cat AS (SELECT plant, plant_ord FROM feeds WHERE kind = 'air' AND plant IS NOT NULL)
SELECT CAST(row_number() OVER (PARTITION BY hour ORDER BY plant_ord, TRY_CAST(idx AS BIGINT), idx) - 1 AS BIGINT) AS id,
       tag AS name_eng, obs_time AS time, grade AS "Grade", plant, hour
FROM raw_air JOIN cat USING (plant)
