WITH cat AS (SELECT plant, plant_ord FROM feeds WHERE kind = 'inoutwater' AND plant IS NOT NULL),
r AS (SELECT r.*, c.plant_ord, string_split(r.water_label, '-') AS parts FROM raw_inoutwater r JOIN cat c USING (plant))
SELECT CAST(row_number() OVER (PARTITION BY hour ORDER BY plant_ord, TRY_CAST(idx AS BIGINT), idx) - 1 AS BIGINT) AS id,
       tag AS name_eng, obs_time AS time, obs_value AS value, parts[1] AS location, parts[2] AS parameter, plant, hour
FROM r
