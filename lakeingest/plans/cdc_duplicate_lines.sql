SELECT seq, count(*) AS copies, count(DISTINCT (lsn, xid, data)) = 1 AS identical FROM replication_log GROUP BY seq HAVING count(*) > 1
