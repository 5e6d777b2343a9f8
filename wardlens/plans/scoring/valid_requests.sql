-- Valid single calls with maps of their members' texts and numbers.
-- uses: request_members, request_validation
SELECT call_id, endpoint AS model_name,
    map_from_entries(list((field, content) ORDER BY field)) AS texts,
    map_from_entries(
        list((field, amount) ORDER BY field) FILTER (field NOT IN ('request_id', 'bill_id'))
    ) AS numbers
FROM request_validation JOIN request_members USING (call_id)
WHERE is_valid
GROUP BY ALL
