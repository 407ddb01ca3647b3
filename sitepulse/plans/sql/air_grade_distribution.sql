SELECT plant, substr(hour, 1, 10) AS day, grade, count(*) AS readings, count(DISTINCT tag) AS tags
FROM raw_air GROUP BY plant, day, grade
