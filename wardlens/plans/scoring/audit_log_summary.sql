-- uses: log_entries, audit_log_records
SELECT count(entry) AS record_count, count(*) - count(entry) AS invalid_line_count,
    (
        SELECT coalesce(string_agg(model || '=' || n, ',' ORDER BY model), '')
        FROM (
            SELECT coalesce(model_name, 'unknown') AS model, count(*) AS n
            FROM audit_log_records WHERE is_record GROUP BY ALL
        )
    ) AS model_record_counts,
    coalesce(string_agg(DISTINCT model_version, ',' ORDER BY model_version), '') AS model_versions,
    coalesce(string_agg(DISTINCT api_version, ',' ORDER BY api_version), '') AS api_versions,
    (SELECT count(*) FROM audit_log_records WHERE NOT metadata_complete)
        AS missing_required_metadata_count,
    count(request_id) - count(DISTINCT request_id) AS duplicate_request_id_count,
    count(DISTINCT feature_hash) AS unique_feature_hash_count,
    min(logged_at_utc) AS first_logged_at_utc, max(logged_at_utc) AS last_logged_at_utc
FROM log_entries
