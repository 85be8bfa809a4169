WITH laps AS (
  SELECT session_key, CASE WHEN json_type(payload, '$.driver_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.driver_number') AS INTEGER) END AS driver_number, CASE WHEN json_type(payload, '$.lap_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.lap_number') AS INTEGER) END AS lap_number,
         CAST(TRY_CAST(CASE WHEN json_type(payload, '$.date_start') = 'VARCHAR' THEN json_extract_string(payload, '$.date_start') END AS TIMESTAMPTZ) AS TIMESTAMP) AS date_start, CASE WHEN json_type(payload, '$.lap_duration') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.lap_duration') AS DOUBLE) END AS lap_duration,
         CASE WHEN json_type(payload, '$.duration_sector_1') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.duration_sector_1') AS DOUBLE) END AS duration_sector_1, CASE WHEN json_type(payload, '$.duration_sector_2') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.duration_sector_2') AS DOUBLE) END AS duration_sector_2,
         CASE WHEN json_type(payload, '$.duration_sector_3') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.duration_sector_3') AS DOUBLE) END AS duration_sector_3, CASE WHEN json_type(payload, '$.is_pit_out_lap') = 'BOOLEAN' THEN CAST(json_extract(payload, '$.is_pit_out_lap') AS BOOLEAN) END AS is_pit_out_lap,
         CASE WHEN json_type(payload, '$.st_speed') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.st_speed') AS INTEGER) END AS st_speed
  FROM (SELECT DISTINCT param_value AS session_key, payload FROM racing_api_objects WHERE endpoint = 'laps')
), valid AS (SELECT * FROM laps WHERE driver_number IS NOT NULL AND lap_duration IS NOT NULL AND is_pit_out_lap IS NOT TRUE), fastest AS (
  SELECT session_key, driver_number, best_lap, lap_number,
         CAST(rank() OVER (PARTITION BY session_key ORDER BY best_lap) AS INTEGER) AS rank
  FROM (SELECT session_key, driver_number, min(lap_duration) AS best_lap,
               arg_min(lap_number, (lap_duration, lap_number IS NULL, lap_number)) AS lap_number
        FROM valid WHERE lap_duration > 0 GROUP BY ALL)
), dr AS (
  SELECT session_key, payload, CASE WHEN json_type(payload, '$.driver_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.driver_number') AS INTEGER) END AS driver_number, CASE WHEN json_type(payload, '$.full_name') = 'VARCHAR' THEN json_extract_string(payload, '$.full_name') END AS full_name,
         CASE WHEN json_type(payload, '$.name_acronym') = 'VARCHAR' THEN json_extract_string(payload, '$.name_acronym') END AS name_acronym, CASE WHEN json_type(payload, '$.team_name') = 'VARCHAR' THEN json_extract_string(payload, '$.team_name') END AS team_name
  FROM (SELECT param_value AS session_key, payload FROM racing_api_objects WHERE endpoint = 'drivers')
),
roster AS (
  SELECT session_key, driver_number, full_name, name_acronym, team_name
  FROM (SELECT *, row_number() OVER (PARTITION BY session_key, driver_number ORDER BY payload DESC) AS rn
        FROM dr WHERE driver_number IS NOT NULL) WHERE rn = 1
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
), mt AS (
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
)
SELECT f.session_key, f.driver_number, r.full_name, r.team_name, f.best_lap, s.session_name, s.meeting_key, m.meeting_name
FROM fastest f LEFT JOIN roster r USING (session_key, driver_number)
LEFT JOIN sessions s USING (session_key) LEFT JOIN meetings m ON m.meeting_key = s.meeting_key
WHERE f.rank = 1
