-- Each member that a risk or claim call has or should have, with its text and whether it is bad.
WITH request_schema(field, kind, lowest, highest, claim_only) AS (
    VALUES ('request_id', 'text', NULL, 80, false), ('age', 'whole', 0, 120, false),
        ('gender', 'category', NULL, NULL, false), ('city', 'category', NULL, NULL, false),
        ('insurance_provider', 'category', NULL, NULL, false),
        ('chronic_flag', 'whole', 0, 1, false), ('department', 'category', NULL, NULL, false),
        ('visit_type', 'category', NULL, NULL, false), ('doctor_id', 'whole', 1, NULL, false),
        ('length_of_stay_hours', 'number', 0, NULL, false),
        ('patient_prior_visit_count', 'whole', 0, NULL, false),
        ('patient_prior_avg_los_hours', 'number', 0, NULL, false),
        ('patient_prior_avg_los_missing_flag', 'whole', 0, 1, false),
        ('registration_date', 'day', NULL, NULL, false), ('visit_date', 'day', NULL, NULL, false),
        ('bill_id', 'whole', 1, NULL, true), ('billed_amount', 'number', 0, NULL, true),
        ('billing_date', 'day', NULL, NULL, true),
        ('provider_prior_claim_count', 'whole', 0, NULL, true),
        ('provider_prior_rejection_rate', 'number', 0, 1, true),
        ('provider_prior_rejection_missing_flag', 'whole', 0, 1, true),
        ('high_billed_amount_flag', 'whole', 0, 1, true),
        ('billed_amount_outlier_flag', 'whole', 0, 1, true),
        ('length_of_stay_hours_outlier_flag', 'whole', 0, 1, true)
), objects AS MATERIALIZED (
    SELECT call_id, endpoint, body
    FROM scoring_requests
    WHERE endpoint IN ('risk', 'claim') AND try(json_type(body)) = 'OBJECT'
), sent AS (
    SELECT call_id, member.key AS field, member.type AS json_kind, member.value ->> '$' AS content
    FROM objects, json_each(body) member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY call_id, member.key)
), expected AS (
    SELECT call_id, request_schema.*
    FROM objects JOIN request_schema ON endpoint = 'claim' OR NOT claim_only
), paired AS (
    SELECT *,
        regexp_replace(content, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS trimmed,
        if(
            json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR regexp_full_match(content, '[+-]?[0-9]+(\.[0-9]+)?'),
            try_cast(content AS DOUBLE), NULL
        ) AS amount
    FROM expected FULL JOIN sent USING (call_id, field)
)
SELECT call_id, field, if(kind = 'text', trimmed, content) AS content, amount,
    NOT coalesce(CASE
        WHEN kind ISNULL THEN false
        WHEN content ISNULL THEN field IN ('request_id', 'bill_id')
        WHEN kind IN ('whole', 'number') THEN isfinite(amount)
            AND amount BETWEEN lowest AND coalesce(highest, amount)
            AND (kind = 'number' OR amount = floor(amount))
        WHEN json_kind <> 'VARCHAR' THEN false
        WHEN kind = 'text' THEN length(trimmed) <= highest
        WHEN kind = 'category'
            THEN content IN (SELECT allowed_value FROM allowed_values WHERE field_name = field)
        ELSE regexp_matches(content, '^\d{4}-\d\d-\d\d($|[T ]\d\d:\d\d)')
            AND try_cast(content AS TIMESTAMP) NOTNULL
    END, false) AS is_bad
FROM paired
