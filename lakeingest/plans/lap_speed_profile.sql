WITH laps AS (
  SELECT session_key, CASE WHEN json_type(payload, '$.driver_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.driver_number') AS INTEGER) END AS driver_number, CASE WHEN json_type(payload, '$.lap_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.lap_number') AS INTEGER) END AS lap_number,
         CAST(TRY_CAST(CASE WHEN json_type(payload, '$.date_start') = 'VARCHAR' THEN json_extract_string(payload, '$.date_start') END AS TIMESTAMPTZ) AS TIMESTAMP) AS date_start, CASE WHEN json_type(payload, '$.lap_duration') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.lap_duration') AS DOUBLE) END AS lap_duration,
         CASE WHEN json_type(payload, '$.duration_sector_1') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.duration_sector_1') AS DOUBLE) END AS duration_sector_1, CASE WHEN json_type(payload, '$.duration_sector_2') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.duration_sector_2') AS DOUBLE) END AS duration_sector_2,
         CASE WHEN json_type(payload, '$.duration_sector_3') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.duration_sector_3') AS DOUBLE) END AS duration_sector_3, CASE WHEN json_type(payload, '$.is_pit_out_lap') = 'BOOLEAN' THEN CAST(json_extract(payload, '$.is_pit_out_lap') AS BOOLEAN) END AS is_pit_out_lap,
         CASE WHEN json_type(payload, '$.st_speed') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.st_speed') AS INTEGER) END AS st_speed
  FROM (SELECT DISTINCT param_value AS session_key, payload FROM racing_api_objects WHERE endpoint = 'laps')
), car AS (
  SELECT session_key, CASE WHEN json_type(payload, '$.driver_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.driver_number') AS INTEGER) END AS driver_number, CAST(TRY_CAST(CASE WHEN json_type(payload, '$.date') = 'VARCHAR' THEN json_extract_string(payload, '$.date') END AS TIMESTAMPTZ) AS TIMESTAMP) AS date, CASE WHEN json_type(payload, '$.speed') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.speed') AS INTEGER) END AS speed,
         CASE WHEN json_type(payload, '$.throttle') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.throttle') AS INTEGER) END AS throttle, CASE WHEN json_type(payload, '$.brake') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.brake') AS INTEGER) END AS brake, CASE WHEN json_type(payload, '$.drs') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.drs') AS INTEGER) END AS drs
  FROM (SELECT DISTINCT param_value AS session_key, payload FROM racing_api_objects WHERE endpoint = 'car_data')
),
lp AS (SELECT DISTINCT session_key, driver_number, lap_number, date_start, lap_duration FROM laps
       WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND lap_number IS NOT NULL
         AND date_start IS NOT NULL AND lap_duration IS NOT NULL AND lap_duration > 0)
SELECT l.session_key, l.driver_number, l.lap_number, l.date_start, l.lap_duration,
       count(c.date) AS n_samples, max(c.speed) AS max_speed
FROM lp l LEFT JOIN car c ON c.session_key = l.session_key AND c.driver_number = l.driver_number
  AND c.date >= l.date_start AND c.date < l.date_start + to_microseconds(CAST(l.lap_duration * 1000000 AS BIGINT))
GROUP BY ALL
