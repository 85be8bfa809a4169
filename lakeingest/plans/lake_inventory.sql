SELECT split_part(object_name, '/', 1) AS bucket,
       substr(object_name, length(split_part(object_name, '/', 1)) + 2) AS object_key, size
FROM lake_objects
WHERE NOT starts_with(string_split(object_name, '/')[-1], '_') AND NOT starts_with(string_split(object_name, '/')[-1], '.')
