WITH r AS (
  SELECT session_key, CASE WHEN json_type(payload, '$.category') = 'VARCHAR' THEN json_extract_string(payload, '$.category') END AS category, CASE WHEN json_type(payload, '$.flag') = 'VARCHAR' THEN json_extract_string(payload, '$.flag') END AS flag, CAST(TRY_CAST(CASE WHEN json_type(payload, '$.date') = 'VARCHAR' THEN json_extract_string(payload, '$.date') END AS TIMESTAMPTZ) AS TIMESTAMP) AS date FROM (SELECT DISTINCT param_value AS session_key, payload FROM racing_api_objects WHERE endpoint = 'race_control'))
SELECT session_key, flag, count(*) AS n_messages, min(date) AS first_at, max(date) AS last_at
FROM r WHERE category = 'Flag' AND flag IS NOT NULL GROUP BY ALL
