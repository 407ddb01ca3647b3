WITH grid AS (
  SELECT hour, base_time, supply_mw, demand_mw, supply_mw - demand_mw AS reserve_mw,
         CASE WHEN demand_mw <> 0 THEN 100.0 * (supply_mw - demand_mw) / demand_mw END AS reserve_pct
  FROM (
    SELECT hour, arg_max_null(base_time, k) AS base_time,
           CASE WHEN regexp_full_match(trim(replace(arg_max_null(supply_mw, k), ',', ''), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(arg_max_null(supply_mw, k), ',', ''), ' ') AS DOUBLE) END AS supply_mw,
           CASE WHEN regexp_full_match(trim(replace(arg_max_null(demand_mw, k), ',', ''), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(arg_max_null(demand_mw, k), ',', ''), ' ') AS DOUBLE) END AS demand_mw
    FROM (SELECT *, (coalesce(base_time, ''), base_time IS NOT NULL, TRY_CAST(idx AS BIGINT), idx) AS k FROM raw_sukub) s
    GROUP BY hour
  )
)
SELECT substr(hour, 1, 10) AS day, arg_max_null(hour, (demand_mw, -CAST(epoch(strptime(hour, '%Y-%m-%d_%H')) / 3600 AS BIGINT))) AS peak_hour,
       max(demand_mw) AS peak_demand_mw, min(demand_mw) AS min_demand_mw, count(*) AS hours
FROM grid WHERE demand_mw IS NOT NULL GROUP BY day
