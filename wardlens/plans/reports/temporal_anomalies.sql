-- uses: encounters
SELECT visit_id, patient_id, registration_date, visit_date, billing_date,
    coalesce(
        if(registration_date > visit_date, 'Visit occurs before patient registration', NULL),
        if(visit_date > billing_date, 'Billing date occurs before visit date', NULL)
    ) AS issue_description
FROM encounters
WHERE issue_description NOTNULL
