-- Typed billing rows with the reason to refuse them, references aside.
-- uses: bill_rows_typed
SELECT *,
    CASE
        WHEN failed_fields <> '' THEN 'invalid'
        WHEN row_number() OVER (PARTITION BY r) > 1 THEN 'repeated'
        WHEN count(DISTINCT r) OVER (PARTITION BY bill_id, failed_fields) > 1
            OR count(DISTINCT r) OVER (PARTITION BY visit_id, failed_fields) > 1 THEN 'conflicting'
    END AS reason
FROM bill_rows_typed r
