-- The exact counts that the patient estimates approximate.
SELECT segment_column, segment_value, period, count(*) AS visit_count,
    count(DISTINCT patient_id) AS patient_count
FROM (
    SELECT *, unnest([strftime(visit_date, '%Y-%m'), 'all']) AS period
    FROM visits JOIN patients USING (patient_id)
) UNPIVOT INCLUDE NULLS (
    segment_value FOR segment_column IN (department, visit_type, insurance_provider, city)
)
GROUP BY ALL
