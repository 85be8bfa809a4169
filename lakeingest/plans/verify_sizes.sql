SELECT m.object_name, m.size AS manifest_size, o.size AS listed_size FROM (
  SELECT *, row_number() OVER (PARTITION BY object_name ORDER BY written_at DESC, size DESC) AS rn FROM landing_manifest
) m JOIN lake_objects o ON o.object_name = m.object_name
WHERE m.rn = 1 AND m.size <> o.size
