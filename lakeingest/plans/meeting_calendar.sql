WITH mt AS (
  SELECT payload, CASE WHEN json_type(payload, '$.meeting_key') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.meeting_key') AS BIGINT) END AS meeting_key,
         coalesce(CASE WHEN json_type(payload, '$.year') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.year') AS INTEGER) END, CAST(param_value AS INTEGER)) AS year,
         CASE WHEN json_type(payload, '$.meeting_name') = 'VARCHAR' THEN json_extract_string(payload, '$.meeting_name') END AS meeting_name, CASE WHEN json_type(payload, '$.country_name') = 'VARCHAR' THEN json_extract_string(payload, '$.country_name') END AS country_name,
         CASE WHEN json_type(payload, '$.circuit_short_name') = 'VARCHAR' THEN json_extract_string(payload, '$.circuit_short_name') END AS circuit_short_name, CAST(TRY_CAST(CASE WHEN json_type(payload, '$.date_start') = 'VARCHAR' THEN json_extract_string(payload, '$.date_start') END AS TIMESTAMPTZ) AS TIMESTAMP) AS date_start
  FROM racing_api_objects WHERE endpoint = 'meetings'
),
meetings AS (
  SELECT meeting_key, year, meeting_name, country_name, circuit_short_name, date_start
  FROM (SELECT *, row_number() OVER (PARTITION BY meeting_key ORDER BY payload DESC) AS rn FROM mt WHERE meeting_key > 0)
  WHERE rn = 1
), st AS (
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
)
SELECT m.meeting_key, m.year, m.meeting_name, count(s.session_key) AS n_sessions,
       count(*) FILTER (WHERE s.session_type = 'Race') AS n_races, min(s.date_start) AS first_session, max(s.date_start) AS last_session
FROM meetings m LEFT JOIN sessions s ON s.meeting_key = m.meeting_key GROUP BY ALL
