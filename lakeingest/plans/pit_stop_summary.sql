WITH p AS (
  SELECT session_key, CASE WHEN json_type(payload, '$.driver_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.driver_number') AS INTEGER) END AS driver_number, CASE WHEN json_type(payload, '$.pit_duration') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.pit_duration') AS DOUBLE) END AS pit_duration FROM (SELECT DISTINCT param_value AS session_key, payload FROM racing_api_objects WHERE endpoint = 'pit'))
SELECT session_key, driver_number, count(*) AS n_stops, avg(pit_duration) AS mean_pit, min(pit_duration) AS min_pit
FROM p WHERE driver_number IS NOT NULL GROUP BY ALL
