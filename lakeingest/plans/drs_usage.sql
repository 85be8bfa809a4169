WITH car AS (
  SELECT session_key, CASE WHEN json_type(payload, '$.driver_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.driver_number') AS INTEGER) END AS driver_number, CAST(TRY_CAST(CASE WHEN json_type(payload, '$.date') = 'VARCHAR' THEN json_extract_string(payload, '$.date') END AS TIMESTAMPTZ) AS TIMESTAMP) AS date, CASE WHEN json_type(payload, '$.speed') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.speed') AS INTEGER) END AS speed,
         CASE WHEN json_type(payload, '$.throttle') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.throttle') AS INTEGER) END AS throttle, CASE WHEN json_type(payload, '$.brake') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.brake') AS INTEGER) END AS brake, CASE WHEN json_type(payload, '$.drs') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.drs') AS INTEGER) END AS drs
  FROM (SELECT DISTINCT param_value AS session_key, payload FROM racing_api_objects WHERE endpoint = 'car_data')
)
SELECT session_key, driver_number, count(*) AS n_drs, count(*) FILTER (WHERE drs IN (10, 12, 14)) / count(*) AS open_share
FROM car WHERE driver_number IS NOT NULL AND drs IS NOT NULL GROUP BY ALL
