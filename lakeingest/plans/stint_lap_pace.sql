WITH laps AS (
  SELECT session_key, CASE WHEN json_type(payload, '$.driver_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.driver_number') AS INTEGER) END AS driver_number, CASE WHEN json_type(payload, '$.lap_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.lap_number') AS INTEGER) END AS lap_number,
         CAST(TRY_CAST(CASE WHEN json_type(payload, '$.date_start') = 'VARCHAR' THEN json_extract_string(payload, '$.date_start') END AS TIMESTAMPTZ) AS TIMESTAMP) AS date_start, CASE WHEN json_type(payload, '$.lap_duration') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.lap_duration') AS DOUBLE) END AS lap_duration,
         CASE WHEN json_type(payload, '$.duration_sector_1') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.duration_sector_1') AS DOUBLE) END AS duration_sector_1, CASE WHEN json_type(payload, '$.duration_sector_2') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.duration_sector_2') AS DOUBLE) END AS duration_sector_2,
         CASE WHEN json_type(payload, '$.duration_sector_3') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.duration_sector_3') AS DOUBLE) END AS duration_sector_3, CASE WHEN json_type(payload, '$.is_pit_out_lap') = 'BOOLEAN' THEN CAST(json_extract(payload, '$.is_pit_out_lap') AS BOOLEAN) END AS is_pit_out_lap,
         CASE WHEN json_type(payload, '$.st_speed') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.st_speed') AS INTEGER) END AS st_speed
  FROM (SELECT DISTINCT param_value AS session_key, payload FROM racing_api_objects WHERE endpoint = 'laps')
), valid AS (SELECT * FROM laps WHERE driver_number IS NOT NULL AND lap_duration IS NOT NULL AND is_pit_out_lap IS NOT TRUE),
st AS (
  SELECT DISTINCT session_key, CASE WHEN json_type(payload, '$.driver_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.driver_number') AS INTEGER) END AS driver_number, CASE WHEN json_type(payload, '$.stint_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.stint_number') AS INTEGER) END AS stint_number,
         upper(trim(CASE WHEN json_type(payload, '$.compound') = 'VARCHAR' THEN json_extract_string(payload, '$.compound') END)) AS compound, CASE WHEN json_type(payload, '$.lap_start') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.lap_start') AS INTEGER) END AS lap_start, CASE WHEN json_type(payload, '$.lap_end') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.lap_end') AS INTEGER) END AS lap_end
  FROM (SELECT DISTINCT param_value AS session_key, payload FROM racing_api_objects WHERE endpoint = 'stints')
),
v AS (SELECT * FROM valid WHERE lap_duration > 0 AND lap_number IS NOT NULL)
SELECT st.session_key, st.driver_number, st.stint_number, st.compound, count(*) AS n_laps, avg(v.lap_duration) AS mean_lap,
       min(v.lap_duration) AS best_lap, CASE WHEN var_pop(v.lap_number) > 0 THEN regr_slope(v.lap_duration, v.lap_number) END AS pace_slope
FROM st JOIN v ON v.session_key = st.session_key AND v.driver_number = st.driver_number
  AND v.lap_number BETWEEN st.lap_start AND st.lap_end
WHERE st.driver_number IS NOT NULL AND st.lap_end >= st.lap_start
GROUP BY ALL
