-- Each past model's unrounded scores per label: by month, and overall where month_start is null.
-- uses: prediction_cases, task_labels
SELECT model_name, algorithm, date_trunc('month', scored_at)::DATE AS month_start, label,
    bool_or(label = task_labels.business_class) AS is_business,
    count(*) FILTER (truth = label) AS support,
    count(*) FILTER (truth = label AND prediction = label) AS correct,
    coalesce(correct / nullif(count(*) FILTER (prediction = label), 0), 0) AS precision,
    coalesce(correct / nullif(support, 0), 0) AS recall,
    coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1_score
FROM prediction_cases JOIN task_labels USING (model_name)
GROUP BY model_name, algorithm, label, ROLLUP (month_start)
