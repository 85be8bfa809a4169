WITH l AS (SELECT DISTINCT ON (seq) seq, lsn, xid, data FROM replication_log),
r AS (SELECT *, row_number() OVER (ORDER BY seq) AS rn FROM l),
c AS (SELECT max(seq) AS cut FROM r WHERE rn <= 1000),
e AS (SELECT min(r.seq) AS close FROM r, c WHERE r.seq >= c.cut AND regexp_matches(r.data, '^COMMIT( [0-9]+)?$'))
SELECT r.seq, r.lsn, r.xid, r.data FROM r, e
WHERE (SELECT count(*) FROM l) <= 1000 OR e.close IS NULL OR r.seq <= e.close
