-- Ready, demo-booked and invited users per active external account.
WITH accounts AS (
    SELECT id AS billing_account_id FROM billing_accounts WHERE is_internal = false AND status = 'active'
), u AS (
    SELECT ID AS user_id, BILLING_ACCOUNT_ID % 10 AS acct, STATUS, IS_DEMO_BOOKED, INVITED_BY,
           :as_of - CAST(strptime(CREATED_AT, '%m/%d/%Y %H:%M:%S') AS DATE) AS age
    FROM users
)
SELECT a.billing_account_id,
       CAST(count(DISTINCT CASE WHEN STATUS = 'ready' THEN user_id END) AS BIGINT) AS ready_user_count,
       CAST(count(DISTINCT CASE WHEN IS_DEMO_BOOKED THEN user_id END) AS BIGINT) AS demo_booked_user_count,
       CAST(count(DISTINCT CASE WHEN INVITED_BY IS NOT NULL THEN user_id END) AS BIGINT) AS invited_user_count
FROM accounts a LEFT JOIN u ON u.acct = a.billing_account_id GROUP BY 1
