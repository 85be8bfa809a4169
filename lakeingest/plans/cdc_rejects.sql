WITH l AS (SELECT DISTINCT ON (seq) seq, lsn, xid, data FROM replication_log)
SELECT seq, lsn, xid, data, CASE WHEN regexp_matches(data, '^table (?:"(?:[^"]|"")+"|[^\s.:"]+)\.(?:"(?:[^"]|"")+"|[^\s.:"]+): TRUNCATE: ') THEN 'truncate' ELSE 'unparsed' END AS reason
FROM l WHERE NOT regexp_matches(data, '^(BEGIN|COMMIT)( [0-9]+)?$') AND NOT regexp_matches(data, '^table ((?:"(?:[^"]|"")+"|[^\s.:"]+))\.((?:"(?:[^"]|"")+"|[^\s.:"]+)): (INSERT|UPDATE|DELETE): ')
