-- Longest run of consecutive active days per known owner (earliest run on ties).
WITH od AS (
    SELECT DISTINCT owner_id, CAST(created_at AS DATE) AS d
    FROM conversation WHERE is_deleted = false AND owner_id IS NOT NULL
), runs AS (
    SELECT owner_id, d - CAST(row_number() OVER (PARTITION BY owner_id ORDER BY d) AS INTEGER) AS g, d FROM od
), r AS (
    SELECT owner_id, count(*) AS len, min(d) AS start FROM runs GROUP BY owner_id, g
)
SELECT owner_id, CAST(len AS INTEGER) AS longest_streak_days, start AS streak_start FROM (
    SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY len DESC, start) AS rn FROM r
) WHERE rn = 1
