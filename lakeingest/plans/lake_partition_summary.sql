WITH s AS (
  SELECT *, string_split(object_name, '/') AS segs FROM lake_objects
), p AS (
  SELECT *, list_position(list_transform(segs, lambda x: contains(x, '=')), true) AS fp FROM s
)
SELECT array_to_string(CASE WHEN fp IS NULL OR fp = 0 THEN segs ELSE segs[1:fp - 1] END, '/') AS dataset,
       count(*) AS n_objects,
       count(DISTINCT array_to_string(list_filter(segs, lambda x: contains(x, '=')), '/')) AS n_partitions,
       sum(size) AS total_bytes, max(last_modified) AS last_modified
FROM p GROUP BY 1
