WITH w AS (
  SELECT session_key, CASE WHEN json_type(payload, '$.air_temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.air_temperature') AS DOUBLE) END AS air, CASE WHEN json_type(payload, '$.track_temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.track_temperature') AS DOUBLE) END AS track, CASE WHEN json_type(payload, '$.rainfall') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.rainfall') AS DOUBLE) END AS rain FROM (SELECT DISTINCT param_value AS session_key, payload FROM racing_api_objects WHERE endpoint = 'weather'))
SELECT session_key, count(*) AS n_readings, min(air) AS air_min, max(air) AS air_max, avg(air) AS air_mean,
       min(track) AS track_min, max(track) AS track_max, avg(track) AS track_mean,
       CASE WHEN count(rain) > 0 THEN count(*) FILTER (WHERE rain > 0) / count(rain) END AS rain_share
FROM w GROUP BY ALL
