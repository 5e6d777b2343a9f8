-- uses: delivered_rows
SELECT table_name, key_column, readings[key_column]::BIGINT AS key_value,
    count(*) AS row_count, count(DISTINCT cells) AS distinct_rows
FROM delivered_rows
JOIN (
    VALUES ('patients', 'patient_id'), ('visits', 'visit_id'),
        ('billing', 'bill_id'), ('billing', 'visit_id')
) unique_keys(table_name, key_column) USING (table_name)
WHERE key_value NOTNULL
GROUP BY ALL
HAVING row_count > 1
