WITH k AS (
  SELECT DISTINCT endpoint, param_name, param_value, unnest(json_keys(payload)) AS key FROM racing_api_objects
),
u AS (SELECT endpoint, list(DISTINCT key) AS all_keys FROM k GROUP BY endpoint),
r AS (SELECT endpoint, param_name, param_value, list(key) AS keys, count(*) AS n_keys FROM k GROUP BY ALL),
n AS (SELECT endpoint, param_name, param_value, count(*) AS n_objects FROM racing_api_objects GROUP BY ALL)
SELECT endpoint, param_name, param_value, n.n_objects, coalesce(r.n_keys, 0) AS n_keys,
       list_sort(list_filter(coalesce(u.all_keys, []), lambda x: NOT list_contains(coalesce(r.keys, []), x))) AS missing_keys
FROM n LEFT JOIN r USING (endpoint, param_name, param_value) LEFT JOIN u USING (endpoint)
