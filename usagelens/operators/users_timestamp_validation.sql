-- User rows whose timestamp text is not a real month-first date and time.
SELECT ID, column_name, raw_text FROM (
    SELECT ID, 'CREATED_AT' AS column_name, CREATED_AT AS raw_text FROM users
    UNION ALL SELECT ID, 'UPDATED_AT', UPDATED_AT FROM users
) WHERE raw_text IS NOT NULL AND NOT (
    regexp_full_match(raw_text, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}')
    AND try_strptime(raw_text, '%m/%d/%Y %H:%M:%S') IS NOT NULL)
