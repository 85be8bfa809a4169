WITH car AS (
  SELECT session_key, CASE WHEN json_type(payload, '$.driver_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.driver_number') AS INTEGER) END AS driver_number,
         CAST(TRY_CAST(CASE WHEN json_type(payload, '$.date') = 'VARCHAR' THEN json_extract_string(payload, '$.date') END AS TIMESTAMPTZ) AS TIMESTAMP) AS date,
         CASE WHEN json_type(payload, '$.speed') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.speed') AS INTEGER) END AS speed,
         CASE WHEN json_type(payload, '$.brake') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.brake') AS INTEGER) END AS brake
  FROM (SELECT DISTINCT param_value AS session_key, payload FROM racing_api_objects WHERE endpoint = 'car_data')
), place AS (
  SELECT session_key, CASE WHEN json_type(payload, '$.driver_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.driver_number') AS INTEGER) END AS driver_number,
         CAST(TRY_CAST(CASE WHEN json_type(payload, '$.date') = 'VARCHAR' THEN json_extract_string(payload, '$.date') END AS TIMESTAMPTZ) AS TIMESTAMP) AS date,
         CASE WHEN json_type(payload, '$.x') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.x') AS INTEGER) END AS x,
         CASE WHEN json_type(payload, '$.y') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.y') AS INTEGER) END AS y,
         CASE WHEN json_type(payload, '$.z') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.z') AS INTEGER) END AS z
  FROM (SELECT DISTINCT param_value AS session_key, payload FROM racing_api_objects WHERE endpoint = 'location')
), best AS (
  SELECT * FROM place WHERE driver_number IS NOT NULL AND date IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_key, driver_number, date ORDER BY x DESC, y DESC, z DESC NULLS LAST) = 1
)
SELECT c.session_key, c.driver_number, c.date, c.speed, c.brake, b.x, b.y, b.z, b.date AS location_at
FROM (SELECT * FROM car WHERE driver_number IS NOT NULL AND date IS NOT NULL) c
ASOF LEFT JOIN best b ON b.session_key = c.session_key AND b.driver_number = c.driver_number AND b.date <= c.date
