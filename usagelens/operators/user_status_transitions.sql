-- Status pairs between consecutive distinct versions of each user.
WITH v AS (
    SELECT DISTINCT ID, CAST(_SDC_SEQUENCE AS DECIMAL(38,0)) AS seq, STATUS FROM users
), p AS (
    SELECT lag(STATUS) OVER w AS from_status, STATUS AS to_status, row_number() OVER w AS n
    FROM v WINDOW w AS (PARTITION BY ID ORDER BY seq)
)
SELECT from_status, to_status, count(*) AS transitions FROM p WHERE n > 1 GROUP BY 1, 2
