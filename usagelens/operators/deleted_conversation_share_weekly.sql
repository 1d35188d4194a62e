-- Per Monday week of start: rows, deleted rows, unknown-flag rows, dropped share.
SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start_date,
       count(*) AS total_rows,
       count(*) FILTER (WHERE is_deleted) AS deleted_rows,
       count(*) FILTER (WHERE is_deleted IS NULL) AS unknown_flag_rows,
       CAST(count(*) FILTER (WHERE is_deleted) + count(*) FILTER (WHERE is_deleted IS NULL) AS DOUBLE) / count(*) AS dropped_share
FROM conversation GROUP BY 1
