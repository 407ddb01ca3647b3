SELECT w.plant, w.hour,
  arg_min_null(CASE WHEN w.wx_label = '기온(℃)' THEN CASE WHEN regexp_full_match(trim(w.obs_value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(w.obs_value, ' ') AS DOUBLE) END END, CASE WHEN w.wx_label = '기온(℃)' THEN (TRY_CAST(w.idx AS BIGINT), w.idx) END) AS temp_c,
  arg_min_null(CASE WHEN w.wx_label = '습도(%)' THEN CASE WHEN regexp_full_match(trim(w.obs_value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(w.obs_value, ' ') AS DOUBLE) END END, CASE WHEN w.wx_label = '습도(%)' THEN (TRY_CAST(w.idx AS BIGINT), w.idx) END) AS humidity_pct,
  arg_min_null(CASE WHEN w.wx_label = '풍속(m/s)' THEN CASE WHEN regexp_full_match(trim(w.obs_value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(w.obs_value, ' ') AS DOUBLE) END END, CASE WHEN w.wx_label = '풍속(m/s)' THEN (TRY_CAST(w.idx AS BIGINT), w.idx) END) AS wind_ms,
  arg_min_null(CASE WHEN w.wx_label = '풍향(deg)' THEN CASE WHEN regexp_full_match(trim(w.obs_value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(w.obs_value, ' ') AS DOUBLE) END END, CASE WHEN w.wx_label = '풍향(deg)' THEN (TRY_CAST(w.idx AS BIGINT), w.idx) END) AS wind_deg,
  arg_min_null(CASE WHEN w.wx_label = '강수량(mm)' THEN CASE WHEN regexp_full_match(trim(w.obs_value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(w.obs_value, ' ') AS DOUBLE) END END, CASE WHEN w.wx_label = '강수량(mm)' THEN (TRY_CAST(w.idx AS BIGINT), w.idx) END) AS rain_mm,
  arg_min_null(CASE WHEN w.wx_label = '기압(hPa)' THEN CASE WHEN regexp_full_match(trim(w.obs_value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(w.obs_value, ' ') AS DOUBLE) END END, CASE WHEN w.wx_label = '기압(hPa)' THEN (TRY_CAST(w.idx AS BIGINT), w.idx) END) AS pressure_hpa
FROM raw_weather w JOIN feeds c ON c.kind = 'weather' AND c.plant = w.plant
GROUP BY w.plant, w.hour
