-- uses: request_members
SELECT call_id, endpoint, NOT coalesce(bool_or(is_bad), true) AS is_valid,
    coalesce(string_agg(field, ',' ORDER BY field) FILTER (is_bad), if(is_valid, '', 'body'))
        AS bad_fields
FROM scoring_requests LEFT JOIN request_members USING (call_id)
WHERE endpoint IN ('risk', 'claim')
GROUP BY call_id, endpoint
