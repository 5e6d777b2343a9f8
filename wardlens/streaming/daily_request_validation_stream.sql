-- uses: request_validation
SELECT received_at::DATE AS received_date, endpoint, count(*) AS call_count,
    count(*) FILTER (NOT is_valid) AS invalid_calls,
    count(*) FILTER (try(json_type(body)) IS DISTINCT FROM 'OBJECT') AS unreadable_bodies,
    round((invalid_calls / call_count)::DECIMAL(38, 12), 6)::DOUBLE AS invalid_rate,
    if(bool_and(is_valid), 'pass', 'fail') AS severity
FROM scoring_requests JOIN request_validation USING (call_id, endpoint)
GROUP BY received_date, endpoint
