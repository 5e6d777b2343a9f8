-- uses: encounters, time_split, valid_requests
WITH both_windows AS (
    SELECT model_name, true AS is_reference, gender, city,
        coalesce(insurance_provider, 'Unknown') AS insurance_provider, department, visit_type,
        COLUMNS(['age', 'length_of_stay_hours', 'billed_amount'])::VARCHAR
    FROM time_split JOIN encounters USING (visit_id)
    WHERE split <> 'test' AND model_name IN (SELECT model_name FROM valid_requests)
    UNION ALL
    SELECT model_name, false, texts['gender'], texts['city'], texts['insurance_provider'],
        texts['department'], texts['visit_type'], texts['age'], texts['length_of_stay_hours'],
        texts['billed_amount']
    FROM valid_requests
), cells AS (
    SELECT *, if(
        feature IN ('age', 'length_of_stay_hours', 'billed_amount'),
        try_cast(content AS DOUBLE), NULL
    ) AS value
    FROM both_windows UNPIVOT (
        content FOR feature IN (COLUMNS(* EXCLUDE (model_name, is_reference)))
    )
    WHERE model_name = 'claim' OR feature <> 'billed_amount'
), deciles AS (
    SELECT model_name, feature, list_sort(list_distinct(list_transform(
        quantile_cont(value, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])
            FILTER (is_reference),
        lambda decile: round(decile, 8)
    )))[2:-2] AS edges
    FROM cells
    GROUP BY ALL
), counts AS (
    SELECT model_name, feature,
        if(value ISNULL, content, len(list_filter(edges, lambda edge: edge < value))::VARCHAR),
        count(*) FILTER (is_reference) AS earlier, count(*) FILTER (NOT is_reference) AS later
    FROM cells JOIN deciles USING (model_name, feature)
    GROUP BY ALL
), shares AS (
    SELECT *, earlier / sum(earlier) OVER whole AS r, later / sum(later) OVER whole AS c
    FROM counts
    WINDOW whole AS (PARTITION BY model_name, feature)
)
SELECT model_name, feature, sum(earlier)::BIGINT AS reference_rows,
    sum(later)::BIGINT AS current_rows,
    round(sum(
        (greatest(c, 1e-6) - greatest(r, 1e-6)) * ln(greatest(c, 1e-6) / greatest(r, 1e-6))
    ), 6) AS psi,
    if(psi < 0.1, 'stable', if(psi < 0.2, 'watch', 'drift')) AS severity
FROM shares
GROUP BY model_name, feature
