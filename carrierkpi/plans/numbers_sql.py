"""Plain-SQL statements of what the queries on phone numbers return, over the source tables."""

MISTYPED_NUMBERS = """
WITH n AS (SELECT msisdn, count(*) AS accounts, list_distinct(list(uid) FILTER (WHERE uid IS NOT NULL)) AS users
           FROM mobile_accounts WHERE msisdn IS NOT NULL GROUP BY msisdn)
SELECT a.msisdn AS number_a, b.msisdn AS number_b, a.accounts AS accounts_a, b.accounts AS accounts_b,
       CAST(coalesce(len(list_intersect(a.users, b.users)), 0) AS BIGINT) AS shared_users
FROM n a JOIN n b ON a.msisdn < b.msisdn AND levenshtein(a.msisdn, b.msisdn) = 1
"""
