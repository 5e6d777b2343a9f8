-- uses: valid_requests, audit_log_records
WITH pairs AS (
    SELECT DISTINCT texts['request_id'] AS request_id,
        try_cast(texts['bill_id'] AS BIGINT) AS bill_id
    FROM valid_requests
    WHERE model_name = 'claim' AND request_id <> '' AND bill_id NOTNULL
), last_lines AS (
    SELECT * FROM audit_log_records
    WHERE model_name = 'claim' AND prediction IN ('Paid', 'Pending', 'Rejected')
    QUALIFY line_id = max(line_id) OVER (PARTITION BY request_id)
)
SELECT request_id, bill_id, line_id, model_version, prediction, claim_status, billed_amount,
    prediction = claim_status AS is_correct
FROM (SELECT * FROM pairs QUALIFY count(*) OVER (PARTITION BY request_id) = 1)
JOIN last_lines USING (request_id)
JOIN billing USING (bill_id)
