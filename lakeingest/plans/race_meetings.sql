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
) SELECT * FROM meetings
