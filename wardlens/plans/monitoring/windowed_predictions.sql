-- Past predictions, each model's earliest four fifths being its reference.
SELECT *,
    row_number() OVER (PARTITION BY model_name, algorithm ORDER BY scored_at, prediction_id) * 5
        <= count(*) OVER (PARTITION BY model_name, algorithm) * 4 AS is_reference
FROM past_predictions
