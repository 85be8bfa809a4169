WITH r AS (
  SELECT endpoint, param_name, param_value, count(*) AS n, count(DISTINCT payload) AS d, sum(octet_length(encode(payload))) AS bytes
  FROM racing_api_objects GROUP BY ALL)
SELECT endpoint, count(*) AS n_requests, CAST(sum(n) AS BIGINT) AS n_objects, CAST(sum(d) AS BIGINT) AS n_distinct,
       CAST(sum(bytes) AS BIGINT) AS payload_bytes, max(n) AS max_per_request
FROM r GROUP BY endpoint
