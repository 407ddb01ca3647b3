WITH hourly AS (
  SELECT plant, plant_num, hour, avg(v) AS output_mw, count(*) AS rows
  FROM (
    SELECT r.plant, r.hour, string_split(r.unit_label, ' ') AS tok, CASE WHEN regexp_full_match(trim(r.obs_value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(r.obs_value, ' ') AS DOUBLE) END AS v
    FROM raw_pwr r JOIN feeds c ON c.kind = 'pwr' AND c.plant = r.plant
  ) t, LATERAL (SELECT CASE WHEN starts_with(tok[1], '신') THEN '신' || regexp_extract(tok[1], '[0-9]+', 0)
                            ELSE regexp_extract(tok[1], '[0-9]+', 0) END AS plant_num)
  WHERE tok[2] = '발전기' AND tok[3] = '출력'
  GROUP BY plant, plant_num, hour
), grid AS (
  SELECT hour, base_time, supply_mw, demand_mw, supply_mw - demand_mw AS reserve_mw,
         CASE WHEN demand_mw <> 0 THEN 100.0 * (supply_mw - demand_mw) / demand_mw END AS reserve_pct
  FROM (
    SELECT hour, arg_max_null(base_time, k) AS base_time,
           CASE WHEN regexp_full_match(trim(replace(arg_max_null(supply_mw, k), ',', ''), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(arg_max_null(supply_mw, k), ',', ''), ' ') AS DOUBLE) END AS supply_mw,
           CASE WHEN regexp_full_match(trim(replace(arg_max_null(demand_mw, k), ',', ''), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(arg_max_null(demand_mw, k), ',', ''), ' ') AS DOUBLE) END AS demand_mw
    FROM (SELECT *, (coalesce(base_time, ''), base_time IS NOT NULL, TRY_CAST(idx AS BIGINT), idx) AS k FROM raw_sukub) s
    GROUP BY hour
  )
),
fleet AS (SELECT hour, sum(output_mw) AS fleet_mw, count(output_mw) AS units FROM hourly GROUP BY hour)
SELECT f.hour, f.fleet_mw, f.units, g.demand_mw, f.fleet_mw / g.demand_mw AS share
FROM fleet f JOIN grid g USING (hour) WHERE f.units > 0 AND g.demand_mw > 0
