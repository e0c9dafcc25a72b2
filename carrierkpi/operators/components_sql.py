"""Plain SQL (DuckDB dialect) of the identity clusters, as an independent check.

It enumerates reachable pairs with a recursive query, which is only sensible
on small tables; the Spark job never forms pairs.
"""

SUBSCRIBER_IDENTITY_CLUSTERS = """
WITH RECURSIVE edges AS (
  SELECT a.id AS src, b.id AS dst FROM mobile_accounts a JOIN mobile_accounts b ON a.uid = b.uid
  UNION SELECT a.id, b.id FROM mobile_accounts a JOIN mobile_accounts b ON a.msisdn = b.msisdn
  UNION SELECT id, id FROM mobile_accounts),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst)
SELECT src AS id, min(dst) AS cluster_id, count(DISTINCT dst) AS cluster_size FROM reach GROUP BY src
"""
