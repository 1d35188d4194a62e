-- Exact distribution of live conversation lengths with an end time.
WITH m AS (
    SELECT conversation_length_minutes AS x FROM (
:sql(stage_conversations)
    ) WHERE is_deleted = false AND updated_at IS NOT NULL
)
SELECT count(x) AS row_count, avg(x) AS mean, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       quantile_cont(x, 0.9) AS p90, max(x) AS max
FROM m
