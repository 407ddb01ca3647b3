WITH cat AS (SELECT plant, plant_ord FROM feeds WHERE kind = 'pwr' AND plant IS NOT NULL),
r AS (SELECT r.*, c.plant_ord, string_split(r.unit_label, ' ') AS tok FROM raw_pwr r JOIN cat c USING (plant))
SELECT CAST(row_number() OVER (PARTITION BY hour ORDER BY plant_ord, TRY_CAST(idx AS BIGINT), idx) - 1 AS BIGINT) AS id,
       tag AS name_eng, obs_time AS time, obs_value AS value,
       CASE WHEN starts_with(tok[1], '신') THEN '신' || regexp_extract(tok[1], '[0-9]+', 0)
            ELSE regexp_extract(tok[1], '[0-9]+', 0) END AS plant_num,
       tok[2] AS component, tok[3] AS measure, plant, hour
FROM r
