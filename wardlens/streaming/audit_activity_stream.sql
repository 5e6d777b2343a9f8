-- uses: audit_log_records
SELECT logged_at_utc::DATE AS log_date, coalesce(model_name, 'unknown') AS model_name,
    coalesce(model_version, 'unknown') AS model_version, count(*) AS record_count,
    count(*) FILTER (prediction IN ('High', 'Rejected')) AS business_class_count,
    round((business_class_count / record_count)::DECIMAL(38, 12), 6)::DOUBLE AS business_class_rate,
    count(request_id) - count(DISTINCT request_id) AS duplicate_request_id_count
FROM audit_log_records
WHERE logged_at_utc NOTNULL
GROUP BY 1, 2, 3
