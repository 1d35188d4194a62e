-- Share of each weekly signup cohort with live activity in each later week.
WITH s AS (
    SELECT ID AS user_id, CAST(date_trunc('week', min(strptime(CREATED_AT, '%m/%d/%Y %H:%M:%S'))) AS DATE) AS cohort_week
    FROM users GROUP BY ID
), c AS (
    SELECT * FROM s WHERE cohort_week IS NOT NULL AND cohort_week <= :as_of
), a AS (
    SELECT DISTINCT owner_id, CAST(date_trunc('week', created_at) AS DATE) AS w FROM conversation
    WHERE is_deleted = false AND CAST(created_at AS DATE) <= :as_of
), sizes AS (
    SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1
), grid AS (
    SELECT cohort_week, cohort_size,
           CAST(unnest(range(0, CAST((CAST(date_trunc('week', :as_of) AS DATE) - cohort_week) / 7 AS BIGINT) + 1)) AS INTEGER) AS week_offset
    FROM sizes
), act AS (
    SELECT c.cohort_week, CAST((a.w - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_users
    FROM c JOIN a ON a.owner_id = c.user_id AND a.w >= c.cohort_week GROUP BY 1, 2
)
SELECT g.cohort_week, g.week_offset, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(act.active_users, 0) AS BIGINT) AS active_users,
       CAST(coalesce(act.active_users, 0) AS DOUBLE) / g.cohort_size AS retention
FROM grid g LEFT JOIN act USING (cohort_week, week_offset)
