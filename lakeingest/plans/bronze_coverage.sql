WITH o AS (
  SELECT DISTINCT
    CAST(regexp_extract(object_name, '^pitwall/bronze/year=(\d+)/meeting_key=(\d+)/session_key=(\d+)/dataset_name=([^/]+)/[^/]+$', 1) AS INTEGER) AS year,
    CAST(regexp_extract(object_name, '^pitwall/bronze/year=(\d+)/meeting_key=(\d+)/session_key=(\d+)/dataset_name=([^/]+)/[^/]+$', 2) AS BIGINT) AS meeting_key,
    CAST(regexp_extract(object_name, '^pitwall/bronze/year=(\d+)/meeting_key=(\d+)/session_key=(\d+)/dataset_name=([^/]+)/[^/]+$', 3) AS BIGINT) AS session_key,
    regexp_extract(object_name, '^pitwall/bronze/year=(\d+)/meeting_key=(\d+)/session_key=(\d+)/dataset_name=([^/]+)/[^/]+$', 4) AS dataset_name
  FROM lake_objects
  WHERE regexp_matches(object_name, '^pitwall/bronze/year=(\d+)/meeting_key=(\d+)/session_key=(\d+)/dataset_name=([^/]+)/[^/]+$')
)
SELECT year, meeting_key, session_key, count(*) AS n_datasets,
       list_sort(list_filter(['drivers', 'intervals', 'laps', 'pit', 'race_control', 'session_result', 'starting_grid', 'stints', 'team_radio', 'weather'],
                             lambda x: NOT list_contains(list(dataset_name), x))) AS missing,
       bool_or(dataset_name IN ('car_data', 'location', 'position')) AS has_high_volume
FROM o GROUP BY ALL
