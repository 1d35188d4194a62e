-- Top-level keys of each published persona's layers object.
WITH t AS (
    SELECT id, regexp_replace(regexp_replace(trim(layers), '^''', ''), '''$', '') AS j
    FROM persona WHERE is_deleted = false AND is_draft = false
)
SELECT id AS persona_id,
       CAST(CASE WHEN json_valid(j) AND json_type(j) = 'OBJECT' THEN len(json_keys(j)) END AS BIGINT) AS layers_key_count
FROM t
