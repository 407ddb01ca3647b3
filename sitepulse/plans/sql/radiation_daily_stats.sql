WITH w AS (SELECT plant, tag, substr(hour, 1, 10) AS day, CASE WHEN regexp_full_match(trim(obs_value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(obs_value, ' ') AS DOUBLE) END AS v FROM raw_radiorate)
SELECT plant, tag, day, count(*) AS n, min(v) AS min_value, max(v) AS max_value, avg(v) AS avg_value
FROM w WHERE tag IS NOT NULL AND v IS NOT NULL GROUP BY ALL
