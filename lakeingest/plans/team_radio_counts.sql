WITH r AS (
  SELECT session_key, CASE WHEN json_type(payload, '$.driver_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.driver_number') AS INTEGER) END AS driver_number, CAST(TRY_CAST(CASE WHEN json_type(payload, '$.date') = 'VARCHAR' THEN json_extract_string(payload, '$.date') END AS TIMESTAMPTZ) AS TIMESTAMP) AS date FROM (SELECT DISTINCT param_value AS session_key, payload FROM racing_api_objects WHERE endpoint = 'team_radio'))
SELECT session_key, driver_number, count(*) AS n_messages, min(date) AS first_at, max(date) AS last_at
FROM r WHERE driver_number IS NOT NULL GROUP BY ALL
