-- uses: screened_patients, screened_visits, screened_bills
WITH changed_patients AS (
    SELECT * EXCLUDE (failed_fields, reason) FROM screened_patients WHERE reason ISNULL
    EXCEPT SELECT * FROM patients
), merged_patients AS (
    SELECT *, if(patient_id IN (SELECT patient_id FROM patients), 'updated', 'inserted')
        AS patient_action
    FROM changed_patients
    UNION ALL SELECT *, 'unchanged' FROM patients ANTI JOIN changed_patients USING (patient_id)
), changed_visits AS (
    SELECT * EXCLUDE (failed_fields, reason)
    FROM screened_visits SEMI JOIN merged_patients USING (patient_id)
    WHERE reason ISNULL
    EXCEPT SELECT * FROM visits
), merged_visits AS (
    SELECT *, if(visit_id IN (SELECT visit_id FROM visits), 'updated', 'inserted') AS visit_action
    FROM changed_visits
    UNION ALL SELECT *, 'unchanged' FROM visits ANTI JOIN changed_visits USING (visit_id)
), changed_bills AS (
    SELECT * EXCLUDE (failed_fields, reason)
    FROM screened_bills sent
    SEMI JOIN merged_visits USING (visit_id)
    ANTI JOIN billing moved ON moved.bill_id = sent.bill_id AND moved.visit_id <> sent.visit_id
    ANTI JOIN billing taken ON taken.visit_id = sent.visit_id AND taken.bill_id <> sent.bill_id
    WHERE reason ISNULL
    EXCEPT SELECT * FROM billing
), merged_bills AS (
    SELECT *, if(bill_id IN (SELECT bill_id FROM billing), 'updated', 'inserted') AS bill_action
    FROM changed_bills
    UNION ALL SELECT *, 'unchanged' FROM billing ANTI JOIN changed_bills USING (bill_id)
)
SELECT visit_id, patient_id, city, insurance_provider, visit_date, length_of_stay_hours, risk_score,
    bill_id, billed_amount, approved_amount, claim_status, patient_action, visit_action, bill_action
FROM merged_visits JOIN merged_patients USING (patient_id) LEFT JOIN merged_bills USING (visit_id)
