WITH cat AS (SELECT plant, plant_ord FROM feeds WHERE kind = 'radiorate' AND plant IS NOT NULL)
SELECT CAST(row_number() OVER (PARTITION BY hour ORDER BY plant_ord, TRY_CAST(idx AS BIGINT), idx) - 1 AS BIGINT) AS id,
       tag AS name_eng, obs_time AS time, obs_value AS value,
       regexp_extract(post_label, 'ERMS-(.*)\(MS-[0-9]+\)', 1) AS location, plant, hour
FROM raw_radiorate JOIN cat USING (plant)
