-- Non-blank log lines with those of their text fields that are present.
WITH objects AS MATERIALIZED (
    SELECT line_id, if(try(json_type(line)) = 'OBJECT', line, NULL) AS entry
    FROM (
        SELECT line_id, regexp_replace(line_text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS line
        FROM audit_log
    )
    WHERE line <> ''
), members AS (
    SELECT line_id, entry, entry -> 'request_id' AS request_id, entry -> 'model_name' AS model_name,
        entry -> 'model_version' AS model_version, entry -> 'prediction' AS prediction,
        entry -> 'feature_hash' AS feature_hash, entry -> 'api_version' AS api_version,
        entry -> 'logged_at_utc' AS logged_at_utc
    FROM objects
)
SELECT line_id, entry, if(
    json_type(COLUMNS(* EXCLUDE (line_id, entry))) = 'VARCHAR',
    nullif(COLUMNS(* EXCLUDE (line_id, entry)) ->> '$', ''), NULL
)
FROM members
