-- Per known persona owner: personas, published ones, mean published prompt length, last update.
SELECT owner_id, count(*) AS persona_count,
       count(*) FILTER (WHERE is_deleted = false AND is_draft = false) AS published_count,
       avg(CASE WHEN is_deleted = false AND is_draft = false THEN length(system_prompt) END) AS avg_published_prompt_length,
       max(updated_at) AS last_updated_at
FROM persona WHERE owner_id IS NOT NULL GROUP BY owner_id
