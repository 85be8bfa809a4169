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
) SELECT * FROM fastest
