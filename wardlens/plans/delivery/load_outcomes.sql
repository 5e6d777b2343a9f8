-- What a fresh load does with each delivered row; the reason is null for a loaded one.
-- uses: screened_patients, screened_visits, screened_bills
WITH judged_visits AS (
    SELECT * REPLACE (coalesce(reason, if(
        patient_id IN (SELECT patient_id FROM screened_patients WHERE reason ISNULL), NULL, 'orphan'
    )) AS reason)
    FROM screened_visits
), judged_bills AS (
    SELECT * REPLACE (coalesce(reason, if(
        visit_id IN (SELECT visit_id FROM judged_visits WHERE reason ISNULL), NULL, 'orphan'
    )) AS reason)
    FROM screened_bills
)
SELECT 'patients' AS table_name, patient_id AS record_id, reason, failed_fields
FROM screened_patients
UNION ALL SELECT 'visits', visit_id, reason, failed_fields FROM judged_visits
UNION ALL SELECT 'billing', bill_id, reason, failed_fields FROM judged_bills
