-- Per arrival day: rows received, rows more than 24 hours late, worst lateness in hours.
WITH l AS (
    SELECT CAST(_sdc_received_at AS DATE) AS received_date,
           (epoch_us(_sdc_received_at) - epoch_us(created_at)) / 3600000000.0 AS h
    FROM conversation
)
SELECT received_date, count(*) AS rows_received, count(*) FILTER (WHERE h > 24) AS late_rows,
       max(h) AS max_lateness_hours, CAST(count(*) FILTER (WHERE h > 24) AS DOUBLE) / count(*) AS late_share
FROM l GROUP BY 1
