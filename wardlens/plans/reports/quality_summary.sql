-- uses: billing_without_visit, visits_without_billing, duplicate_patient_ids
-- uses: invalid_operational_values, missing_insurance_visits, temporal_anomalies
SELECT *
FROM (
    VALUES
    ('Billing records without visit record',
        (SELECT count(*) FROM billing_without_visit), 'Critical relationship integrity'),
    ('Visits without billing record',
        (SELECT count(*) FROM visits_without_billing), 'Critical relationship integrity'),
    ('Duplicate patient_id values in raw source',
        (SELECT count(*) FROM duplicate_patient_ids), 'Primary key integrity'),
    ('Missing or invalid length_of_stay_hours/payment_days',
        (SELECT count(*) FROM invalid_operational_values), 'Operational data quality'),
    ('Visits linked to missing insurance provider',
        (SELECT count(*) FROM missing_insurance_visits), 'Revenue analytics completeness'),
    ('Temporal anomalies: visit before registration or bill before visit',
        (SELECT count(*) FROM temporal_anomalies), 'Business logic consistency')
) checks(quality_check, issue_count, severity)
