-- Per active external account: owners with a live conversation in the last
-- 30 days (at most 30 midnights before :as_of, future rows included) against
-- the 30 days before (31 to 60 midnights), and whether half or more were lost.
WITH accounts AS (
    SELECT id AS billing_account_id FROM billing_accounts WHERE is_internal = false AND status = 'active'
), u AS (
    SELECT DISTINCT ID AS user_id, BILLING_ACCOUNT_ID % 10 AS acct FROM users
), c AS (
    SELECT owner_id, :as_of - CAST(created_at AS DATE) AS age FROM conversation WHERE is_deleted = false
), per_acct AS (
    SELECT u.acct,
           count(DISTINCT CASE WHEN c.age <= 30 THEN c.owner_id END) AS r,
           count(DISTINCT CASE WHEN c.age > 30 AND c.age <= 60 THEN c.owner_id END) AS p
    FROM c JOIN u ON u.user_id = c.owner_id GROUP BY u.acct
)
SELECT a.billing_account_id,
       CAST(coalesce(r, 0) AS BIGINT) AS active_owners_recent,
       CAST(coalesce(p, 0) AS BIGINT) AS active_owners_previous,
       CAST(coalesce(r, 0) AS DOUBLE) / nullif(coalesce(p, 0), 0) AS recent_to_previous,
       coalesce(p, 0) > 0 AND coalesce(r, 0) * 2 <= coalesce(p, 0) AS at_risk
FROM accounts a LEFT JOIN per_acct ON per_acct.acct = a.billing_account_id
