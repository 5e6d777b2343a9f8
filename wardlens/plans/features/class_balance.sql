-- uses: encounters, time_split
WITH counts AS (
    SELECT model_name, part AS split, class_label, count(*) AS row_count
    FROM (
        SELECT model_name, unnest(['all', if(split = 'test', 'test', 'train')]) AS part,
            if(model_name = 'risk', risk_score, claim_status) AS class_label
        FROM time_split JOIN encounters USING (visit_id)
    )
    GROUP BY ALL
)
SELECT *, round((100 * row_count / sum(row_count) OVER part)::DECIMAL(38, 12), 2)::DOUBLE AS pct,
    sum(row_count) OVER part / (row_count * count(*) OVER part) AS class_weight
FROM counts
WINDOW part AS (PARTITION BY model_name, split)
