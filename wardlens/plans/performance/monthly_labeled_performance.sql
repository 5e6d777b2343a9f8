-- uses: label_scores
SELECT model_name, algorithm, month_start, sum(support)::BIGINT AS case_count,
    round((sum(correct) / sum(support))::DECIMAL(38, 12), 6)::DOUBLE AS accuracy,
    round(avg(f1_score)::DECIMAL(38, 12), 6)::DOUBLE AS macro_f1,
    max(support) FILTER (is_business) AS business_support,
    round((max(recall) FILTER (is_business AND support > 0))::DECIMAL(38, 12), 6)::DOUBLE
        AS business_recall
FROM label_scores
WHERE month_start NOTNULL
GROUP BY ALL
