WITH l AS (SELECT DISTINCT ON (seq) seq, lsn, xid, data FROM replication_log), h AS (
  SELECT seq, lsn, xid, regexp_extract(data, '^table ((?:"(?:[^"]|"")+"|[^\s.:"]+))\.((?:"(?:[^"]|"")+"|[^\s.:"]+)): (INSERT|UPDATE|DELETE): ', 1) AS s, regexp_extract(data, '^table ((?:"(?:[^"]|"")+"|[^\s.:"]+))\.((?:"(?:[^"]|"")+"|[^\s.:"]+)): (INSERT|UPDATE|DELETE): ', 2) AS t,
         regexp_extract(data, '^table ((?:"(?:[^"]|"")+"|[^\s.:"]+))\.((?:"(?:[^"]|"")+"|[^\s.:"]+)): (INSERT|UPDATE|DELETE): ', 3) AS op
  FROM l WHERE regexp_matches(data, '^table ((?:"(?:[^"]|"")+"|[^\s.:"]+))\.((?:"(?:[^"]|"")+"|[^\s.:"]+)): (INSERT|UPDATE|DELETE): ')
)
SELECT CASE WHEN length(s) >= 2 AND starts_with(s, '"') AND ends_with(s, '"') THEN replace(s[2:-2], '""', '"') ELSE s END AS schema_name, CASE WHEN length(t) >= 2 AND starts_with(t, '"') AND ends_with(t, '"') THEN replace(t[2:-2], '""', '"') ELSE t END AS table_name, op, count(*) AS n_changes,
       count(DISTINCT xid) AS n_transactions, min(seq) AS first_seq, max(seq) AS last_seq
FROM h GROUP BY 1, 2, 3
