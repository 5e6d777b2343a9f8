-- uses: prediction_cases
SELECT model_name, algorithm, segment_column, coalesce(segment, 'Unknown') AS segment_value,
    count(*) AS row_count,
    round(avg(is_correct)::DECIMAL(38, 12), 6)::DOUBLE AS accuracy,
    business_class,
    count(*) FILTER (truth = business_class) AS business_class_support,
    round((avg(is_correct) FILTER (truth = business_class))::DECIMAL(38, 12), 6)::DOUBLE
        AS business_recall,
    round(avg(if(prediction = business_class, 1, 0))::DECIMAL(38, 12), 6)::DOUBLE
        AS prediction_business_class_rate,
    round(avg(if(truth = business_class, 1, 0))::DECIMAL(38, 12), 6)::DOUBLE
        AS actual_business_class_rate
FROM (
    SELECT *, if(prediction = truth, 1, 0) AS is_correct
    FROM prediction_cases JOIN patients USING (patient_id)
) UNPIVOT INCLUDE NULLS (segment FOR segment_column IN (gender, city, insurance_provider))
GROUP BY ALL
