-- uses: patient_rows_typed, visit_rows_typed, bill_rows_typed
SELECT child_table, missing_id, count(*) AS child_rows
FROM (
    SELECT 'visits' AS child_table, patient_id AS missing_id
    FROM visit_rows_typed ANTI JOIN patient_rows_typed USING (patient_id)
    UNION ALL
    SELECT 'billing', visit_id FROM bill_rows_typed ANTI JOIN visit_rows_typed USING (visit_id)
)
WHERE missing_id NOTNULL
GROUP BY ALL
