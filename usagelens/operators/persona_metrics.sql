-- Prompt and context lengths and ages of published personas.
SELECT id AS persona_id,
       CAST(length(context) AS BIGINT) AS context_length,
       CAST(length(system_prompt) AS BIGINT) AS system_prompt_length,
       CAST(CAST(updated_at AS DATE) - CAST(created_at AS DATE) AS BIGINT) AS days_since_last_update,
       CAST(:as_of - CAST(created_at AS DATE) AS BIGINT) AS days_since_creation
FROM persona
WHERE is_deleted = false AND is_draft = false
