-- Newest version per user id (sequence compared as an integer).
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ID ORDER BY CAST(_SDC_SEQUENCE AS DECIMAL(38,0)) DESC) AS rn FROM users
) WHERE rn = 1
