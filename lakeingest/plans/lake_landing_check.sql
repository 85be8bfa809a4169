SELECT object_name, job, written_at AS last_written FROM (
  SELECT *, row_number() OVER (PARTITION BY object_name ORDER BY written_at DESC, job ASC) AS rn FROM landing_manifest
) m
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM lake_objects o WHERE o.object_name = m.object_name)
