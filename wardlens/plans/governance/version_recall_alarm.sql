-- uses: prediction_cases, logged_claim_outcomes, audit_log_records
WITH cases AS (
    SELECT 'batch' AS source, scored.model_name, model_version, scored_at, prediction, truth
    FROM prediction_cases scored
    LEFT JOIN prediction_releases USING (prediction_id) LEFT JOIN model_releases USING (release_id)
    UNION ALL
    SELECT 'service', 'claim', traced.model_version, logged_at_utc, traced.prediction, claim_status
    FROM logged_claim_outcomes traced JOIN audit_log_records USING (line_id)
    WHERE logged_at_utc NOTNULL
), months AS (
    SELECT source, model_name, coalesce(model_version, 'unknown') AS model_version,
        date_trunc('month', scored_at)::DATE AS month_start, count(*) AS case_count,
        count(*) FILTER (truth IN ('High', 'Rejected')) AS business_support,
        round((avg((prediction = truth)::INT) FILTER (truth IN ('High', 'Rejected')))
            ::DECIMAL(38, 12), 6)::DOUBLE AS business_recall
    FROM cases
    GROUP BY ALL
), judged AS (
    SELECT months.*, baseline_recall,
        round((baseline_recall - business_recall)::DECIMAL(38, 12), 6)::DOUBLE AS recall_drop,
        CASE WHEN baseline_recall ISNULL THEN 'no_baseline' WHEN business_support < 20 THEN 'too_few'
            WHEN recall_drop > 0.05 THEN 'alarm' ELSE 'ok' END AS status
    FROM months LEFT JOIN model_releases USING (model_version)
)
SELECT *, status = 'alarm' AND NOT EXISTS (
    FROM judged later
    WHERE later.source = own.source AND later.model_name = own.model_name
        AND later.model_version = own.model_version AND later.month_start > own.month_start
        AND later.status IN ('alarm', 'ok')
) AS urgent
FROM judged own
