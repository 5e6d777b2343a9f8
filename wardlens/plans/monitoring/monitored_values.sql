-- Every monitored value of every encounter, once in each task's order, with its window.
-- uses: claim_inputs
WITH windows AS (
    SELECT 'risk' AS model_name, visit_id,
        row_number() OVER (ORDER BY visit_date, visit_id) * 5 <= count(*) OVER () * 4
            AS is_reference
    FROM claim_inputs
    UNION ALL
    SELECT 'claim', visit_id,
        row_number() OVER (ORDER BY billing_date NULLS LAST, bill_id, visit_id) * 5
            <= count(*) OVER () * 4
    FROM claim_inputs
), cells AS (
    SELECT *
    FROM (
        SELECT visit_id, visit_date,
            COLUMNS(* EXCLUDE (bill_id, visit_id, visit_date, billing_date, claim_status))::VARCHAR
        FROM claim_inputs
    ) UNPIVOT INCLUDE NULLS (content FOR field IN (COLUMNS(* EXCLUDE (visit_id, visit_date))))
)
SELECT *,
    field IN (
        'gender', 'city', 'insurance_provider', 'department', 'visit_type', 'doctor_id', 'age_band'
    ) AS is_category,
    if(is_category, NULL, try_cast(content AS DOUBLE)) AS value
FROM windows JOIN cells USING (visit_id)
