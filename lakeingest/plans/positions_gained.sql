WITH res AS (
  SELECT session_key, payload, CASE WHEN json_type(payload, '$.driver_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.driver_number') AS INTEGER) END AS driver_number, CASE WHEN json_type(payload, '$.position') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.position') AS INTEGER) END AS position,
         CASE WHEN json_type(payload, '$.number_of_laps') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.number_of_laps') AS INTEGER) END AS number_of_laps, CASE WHEN json_type(payload, '$.gap_to_leader') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.gap_to_leader') AS DOUBLE) END AS gap_s,
         CASE WHEN regexp_matches(CASE WHEN json_type(payload, '$.gap_to_leader') = 'VARCHAR' THEN json_extract_string(payload, '$.gap_to_leader') END, '^\+\s*\d+\s*LAPS?$')
              THEN CAST(regexp_extract(CASE WHEN json_type(payload, '$.gap_to_leader') = 'VARCHAR' THEN json_extract_string(payload, '$.gap_to_leader') END, '^\+\s*(\d+)', 1) AS INTEGER) END AS laps_behind,
         CASE WHEN json_type(payload, '$.duration') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.duration') AS DOUBLE) END AS duration, CASE WHEN json_type(payload, '$.dnf') = 'BOOLEAN' THEN CAST(json_extract(payload, '$.dnf') AS BOOLEAN) END AS dnf, CASE WHEN json_type(payload, '$.dns') = 'BOOLEAN' THEN CAST(json_extract(payload, '$.dns') AS BOOLEAN) END AS dns, CASE WHEN json_type(payload, '$.dsq') = 'BOOLEAN' THEN CAST(json_extract(payload, '$.dsq') AS BOOLEAN) END AS dsq
  FROM (SELECT DISTINCT param_value AS session_key, payload FROM racing_api_objects WHERE endpoint = 'session_result')
),
results AS (
  SELECT session_key, driver_number, position, number_of_laps, gap_s, laps_behind, duration, dnf, dns, dsq
  FROM (SELECT *, row_number() OVER (PARTITION BY session_key, driver_number
                                     ORDER BY position ASC NULLS LAST, payload DESC) AS rn
        FROM res WHERE driver_number IS NOT NULL) WHERE rn = 1
),
g AS (SELECT session_key, CASE WHEN json_type(payload, '$.driver_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.driver_number') AS INTEGER) END AS driver_number, CASE WHEN json_type(payload, '$.position') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.position') AS INTEGER) END AS position FROM (SELECT param_value AS session_key, payload FROM racing_api_objects WHERE endpoint = 'starting_grid')),
grid AS (SELECT session_key, driver_number, min(position) AS grid FROM g WHERE driver_number IS NOT NULL GROUP BY ALL)
SELECT g.session_key, g.driver_number, g.grid, r.position AS finish, CAST(g.grid - r.position AS INTEGER) AS gained
FROM grid g JOIN results r USING (session_key, driver_number) WHERE g.grid IS NOT NULL AND r.position IS NOT NULL
