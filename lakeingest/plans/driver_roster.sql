WITH dr AS (
  SELECT session_key, payload, CASE WHEN json_type(payload, '$.driver_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.driver_number') AS INTEGER) END AS driver_number, CASE WHEN json_type(payload, '$.full_name') = 'VARCHAR' THEN json_extract_string(payload, '$.full_name') END AS full_name,
         CASE WHEN json_type(payload, '$.name_acronym') = 'VARCHAR' THEN json_extract_string(payload, '$.name_acronym') END AS name_acronym, CASE WHEN json_type(payload, '$.team_name') = 'VARCHAR' THEN json_extract_string(payload, '$.team_name') END AS team_name
  FROM (SELECT param_value AS session_key, payload FROM racing_api_objects WHERE endpoint = 'drivers')
),
roster AS (
  SELECT session_key, driver_number, full_name, name_acronym, team_name
  FROM (SELECT *, row_number() OVER (PARTITION BY session_key, driver_number ORDER BY payload DESC) AS rn
        FROM dr WHERE driver_number IS NOT NULL) WHERE rn = 1
) SELECT * FROM roster
