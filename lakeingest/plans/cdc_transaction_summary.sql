WITH l AS (SELECT DISTINCT ON (seq) seq, lsn, xid, data FROM replication_log)
SELECT xid, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_lines,
       count(*) FILTER (WHERE regexp_matches(data, '^table ((?:"(?:[^"]|"")+"|[^\s.:"]+))\.((?:"(?:[^"]|"")+"|[^\s.:"]+)): (INSERT|UPDATE|DELETE): ')) AS n_changes,
       bool_or(regexp_matches(data, '^COMMIT( [0-9]+)?$')) AS committed
FROM l GROUP BY xid
