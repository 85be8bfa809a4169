WITH st AS (
  SELECT payload, CASE WHEN json_type(payload, '$.session_key') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.session_key') AS BIGINT) END AS session_key,
         coalesce(CASE WHEN json_type(payload, '$.meeting_key') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.meeting_key') AS BIGINT) END, param_value) AS meeting_key,
         CASE WHEN json_type(payload, '$.session_name') = 'VARCHAR' THEN json_extract_string(payload, '$.session_name') END AS session_name, CASE WHEN json_type(payload, '$.session_type') = 'VARCHAR' THEN json_extract_string(payload, '$.session_type') END AS session_type,
         CAST(TRY_CAST(CASE WHEN json_type(payload, '$.date_start') = 'VARCHAR' THEN json_extract_string(payload, '$.date_start') END AS TIMESTAMPTZ) AS TIMESTAMP) AS date_start, CAST(TRY_CAST(CASE WHEN json_type(payload, '$.date_end') = 'VARCHAR' THEN json_extract_string(payload, '$.date_end') END AS TIMESTAMPTZ) AS TIMESTAMP) AS date_end
  FROM racing_api_objects WHERE endpoint = 'sessions'
),
sessions AS (
  SELECT session_key, meeting_key, session_name, session_type, date_start, date_end,
         CAST(epoch(date_end) - epoch(date_start) AS BIGINT) AS duration_s
  FROM (SELECT *, row_number() OVER (PARTITION BY session_key ORDER BY payload DESC) AS rn FROM st WHERE session_key > 0)
  WHERE rn = 1
) SELECT * FROM sessions
