WITH v AS (SELECT plant, CASE WHEN regexp_full_match(trim(obs_value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(obs_value, ' ') AS DOUBLE) END AS v FROM raw_radiorate),
r AS (SELECT plant, v, row_number() OVER (PARTITION BY plant ORDER BY v) AS rk, count(*) OVER (PARTITION BY plant) AS n FROM v WHERE v IS NOT NULL)
SELECT plant, any_value(n) AS n,
       min(v) FILTER (WHERE rk >= ceil(0.5 * n)) AS p50, min(v) FILTER (WHERE rk >= ceil(0.95 * n)) AS p95,
       min(v) FILTER (WHERE rk >= ceil(0.99 * n)) AS p99
FROM r GROUP BY plant
