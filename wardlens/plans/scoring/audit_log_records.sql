-- uses: log_entries
SELECT line_id, entry NOTNULL AS is_record, request_id, model_name, model_version, prediction,
    feature_hash, api_version,
    try_cast((entry -> 'probabilities' -> prediction)::VARCHAR AS DOUBLE) AS predicted_probability,
    timezone('UTC', try_cast(entries.logged_at_utc AS TIMESTAMPTZ)) AS logged_at_utc,
    if(is_record, (
        request_id || model_name || model_version || prediction || feature_hash
            || entries.logged_at_utc
    ) NOTNULL, NULL) AS metadata_complete
FROM log_entries entries
