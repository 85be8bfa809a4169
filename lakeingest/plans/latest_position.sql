WITH p AS (
  SELECT session_key, CASE WHEN json_type(payload, '$.driver_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.driver_number') AS INTEGER) END AS driver_number, CAST(TRY_CAST(CASE WHEN json_type(payload, '$.date') = 'VARCHAR' THEN json_extract_string(payload, '$.date') END AS TIMESTAMPTZ) AS TIMESTAMP) AS date, CASE WHEN json_type(payload, '$.position') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.position') AS INTEGER) END AS position
  FROM (SELECT param_value AS session_key, payload FROM racing_api_objects WHERE endpoint = 'position'))
SELECT session_key, driver_number, arg_max(position, (date, -position)) AS position, max(date) AS as_of,
       count(DISTINCT (date, position)) AS n_updates
FROM p WHERE driver_number IS NOT NULL AND date IS NOT NULL AND position IS NOT NULL GROUP BY ALL
