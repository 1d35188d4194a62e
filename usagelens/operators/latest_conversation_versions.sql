-- Newest version per conversation id.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _sdc_sequence DESC) AS rn FROM conversation
) WHERE rn = 1
