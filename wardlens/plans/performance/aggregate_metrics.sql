-- uses: label_scores
SELECT model_name, algorithm, sum(support)::BIGINT AS case_count,
    round((sum(correct) / sum(support))::DECIMAL(38, 12), 6)::DOUBLE AS accuracy,
    round((avg(recall) FILTER (support > 0))::DECIMAL(38, 12), 6)::DOUBLE AS balanced_accuracy,
    round(avg(precision)::DECIMAL(38, 12), 6)::DOUBLE AS macro_precision,
    round(avg(recall)::DECIMAL(38, 12), 6)::DOUBLE AS macro_recall,
    round(avg(f1_score)::DECIMAL(38, 12), 6)::DOUBLE AS macro_f1,
    round(weighted_avg(f1_score, support)::DECIMAL(38, 12), 6)::DOUBLE AS weighted_f1,
    max(label) FILTER (is_business) AS business_class,
    round((max(recall) FILTER (is_business))::DECIMAL(38, 12), 6)::DOUBLE AS business_recall
FROM label_scores
WHERE month_start ISNULL
GROUP BY ALL
