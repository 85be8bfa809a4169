WITH o AS (
  SELECT DISTINCT endpoint, param_value, payload FROM racing_api_objects WHERE endpoint IN ('meetings', 'sessions')),
k AS (SELECT *, CASE WHEN endpoint = 'meetings' THEN 'meeting_key' ELSE 'session_key' END AS key_name FROM o),
f AS (SELECT *, json_extract(payload, '$.' || key_name) AS j, json_type(payload, '$.' || key_name) AS t FROM k)
SELECT endpoint, param_value, payload, key_name, CAST(j AS VARCHAR) AS key_value,
       NOT (j IS NULL OR t = 'NULL' OR (t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(j AS DOUBLE) = 0)
            OR (t = 'VARCHAR' AND json_extract_string(payload, '$.' || key_name) = '')) AS descend
FROM f
