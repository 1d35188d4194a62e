-- Staged personas: id, uuid and name prefixed with persona_.
SELECT id AS persona_id, uuid AS persona_uuid, name AS persona_name, owner_id, system_prompt, context,
       layers, is_deleted, created_at, updated_at, default_replica_id, pipeline_mode, objectives_id,
       guardrails_id, greeting, is_draft, session_id, public_id
FROM persona
