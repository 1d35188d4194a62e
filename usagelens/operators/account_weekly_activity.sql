-- Weekly owners, conversations and minutes per active external account.
WITH accounts AS (
    SELECT id AS billing_account_id FROM billing_accounts WHERE is_internal = false AND status = 'active'
), u AS (SELECT ID AS user_id, BILLING_ACCOUNT_ID % 10 AS acct FROM users),
c AS (
    SELECT owner_id, uuid, CAST(date_trunc('week', created_at) AS DATE) AS w, (epoch_us(date_trunc('minute', updated_at)) - epoch_us(date_trunc('minute', created_at))) // 60000000 AS minutes
    FROM conversation WHERE is_deleted = false
)
SELECT u.acct AS billing_account_id, c.w AS week_start_date,
       CAST(count(DISTINCT c.owner_id) AS BIGINT) AS weekly_active_users,
       CAST(count(DISTINCT c.uuid) AS BIGINT) AS weekly_conversation_count,
       CAST(coalesce(sum(c.minutes), 0) AS BIGINT) AS weekly_total_minutes
FROM c JOIN u ON u.user_id = c.owner_id JOIN accounts a ON a.billing_account_id = u.acct
WHERE c.w <= :as_of
GROUP BY 1, 2
