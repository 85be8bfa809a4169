WITH s AS (
  SELECT session_key, CASE WHEN json_type(payload, '$.driver_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.driver_number') AS INTEGER) END AS driver_number, upper(trim(CASE WHEN json_type(payload, '$.compound') = 'VARCHAR' THEN json_extract_string(payload, '$.compound') END)) AS compound,
         CASE WHEN json_type(payload, '$.lap_start') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.lap_start') AS INTEGER) END AS lap_start, CASE WHEN json_type(payload, '$.lap_end') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.lap_end') AS INTEGER) END AS lap_end FROM (SELECT DISTINCT param_value AS session_key, payload FROM racing_api_objects WHERE endpoint = 'stints'))
SELECT session_key, driver_number, compound, count(*) AS n_stints,
       CAST(sum(CASE WHEN lap_end >= lap_start THEN lap_end - lap_start + 1 ELSE 0 END) AS BIGINT) AS total_laps
FROM s WHERE driver_number IS NOT NULL GROUP BY ALL
