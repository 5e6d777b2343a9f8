-- Every delivered row as a map from field to reading, with its failed fields in column order.
-- uses: delivered_cells
WITH placed AS (
    SELECT *, list_position([
        'bill_id', 'visit_id', 'patient_id', 'age', 'gender', 'city', 'insurance_provider',
        'chronic_flag', 'registration_date', 'visit_date', 'department', 'visit_type',
        'length_of_stay_hours', 'risk_score', 'doctor_id', 'billed_amount', 'approved_amount',
        'claim_status', 'payment_days', 'billing_date'
    ], field_name) AS place
    FROM delivered_cells
)
SELECT table_name, row_id,
    map_from_entries(list((field_name, reading))) AS readings,
    list(cell ORDER BY place) AS cells,
    coalesce(string_agg(field_name, ',' ORDER BY place) FILTER (fault NOTNULL), '') AS failed_fields
FROM placed
GROUP BY table_name, row_id
