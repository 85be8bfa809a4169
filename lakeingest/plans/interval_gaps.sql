WITH r AS (
  SELECT session_key, CASE WHEN json_type(payload, '$.driver_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.driver_number') AS INTEGER) END AS driver_number, CAST(TRY_CAST(CASE WHEN json_type(payload, '$.date') = 'VARCHAR' THEN json_extract_string(payload, '$.date') END AS TIMESTAMPTZ) AS TIMESTAMP) AS date, CASE WHEN json_type(payload, '$.gap_to_leader') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.gap_to_leader') AS DOUBLE) END AS gap,
         CASE WHEN json_type(payload, '$.gap_to_leader') = 'VARCHAR' THEN json_extract_string(payload, '$.gap_to_leader') END AS gap_text FROM (SELECT DISTINCT param_value AS session_key, payload FROM racing_api_objects WHERE endpoint = 'intervals'))
SELECT session_key, driver_number,
       arg_max(gap, (date, -gap)) FILTER (WHERE gap IS NOT NULL) AS last_gap,
       max(date) FILTER (WHERE gap IS NOT NULL) AS last_gap_at,
       count(*) FILTER (WHERE gap_text LIKE '+%' AND (gap_text LIKE '%LAP' OR gap_text LIKE '%LAPS')) AS n_lapped
FROM r WHERE driver_number IS NOT NULL AND date IS NOT NULL GROUP BY ALL
