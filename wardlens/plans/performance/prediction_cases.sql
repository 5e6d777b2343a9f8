-- Past predictions whose prediction and truth are both labels of their task.
-- uses: task_labels
SELECT scored.*, business_class
FROM (
    SELECT past_predictions.*, patient_id,
        if(model_name = 'risk', risk_score, claim_status) AS truth
    FROM past_predictions LEFT JOIN visits USING (visit_id) LEFT JOIN billing USING (visit_id)
) scored
JOIN task_labels ON task_labels.model_name = scored.model_name AND label = prediction
WHERE truth NOTNULL
