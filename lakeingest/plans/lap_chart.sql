WITH laps AS (
  SELECT session_key, CASE WHEN json_type(payload, '$.driver_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.driver_number') AS INTEGER) END AS driver_number,
         CASE WHEN json_type(payload, '$.lap_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.lap_number') AS INTEGER) END AS lap_number,
         CAST(TRY_CAST(CASE WHEN json_type(payload, '$.date_start') = 'VARCHAR' THEN json_extract_string(payload, '$.date_start') END AS TIMESTAMPTZ) AS TIMESTAMP) AS date_start,
         CASE WHEN json_type(payload, '$.lap_duration') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.lap_duration') AS DOUBLE) END AS lap_duration
  FROM (SELECT DISTINCT param_value AS session_key, payload FROM racing_api_objects WHERE endpoint = 'laps')
), ended AS (
  SELECT DISTINCT session_key, driver_number, lap_number, date_start,
         date_start + to_microseconds(CAST(round(lap_duration * 1000000) AS BIGINT)) AS lap_end
  FROM laps WHERE driver_number IS NOT NULL AND lap_number IS NOT NULL AND date_start IS NOT NULL AND lap_duration > 0
), reports AS (
  SELECT session_key, CASE WHEN json_type(payload, '$.driver_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.driver_number') AS INTEGER) END AS driver_number,
         CAST(TRY_CAST(CASE WHEN json_type(payload, '$.date') = 'VARCHAR' THEN json_extract_string(payload, '$.date') END AS TIMESTAMPTZ) AS TIMESTAMP) AS date,
         CASE WHEN json_type(payload, '$.position') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.position') AS INTEGER) END AS position
  FROM (SELECT param_value AS session_key, payload FROM racing_api_objects WHERE endpoint = 'position')
), best AS (
  SELECT session_key, driver_number, date, min(position) AS position FROM reports
  WHERE driver_number IS NOT NULL AND date IS NOT NULL AND position IS NOT NULL GROUP BY ALL
)
SELECT l.*, b.position, b.date AS position_at
FROM ended l ASOF LEFT JOIN best b ON b.session_key = l.session_key AND b.driver_number = l.driver_number AND b.date <= l.lap_end
