-- Monitored values with their bucket: the category, or the number of the reference decile.
-- Values and deciles are compared to 10 decimals, which hides interpolation noise.
-- uses: monitored_values
WITH deciles AS (
    SELECT model_name, field, list_sort(list_distinct(list_transform(
        quantile_cont(value, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])
            FILTER (is_reference),
        lambda decile: round(decile, 10)
    )))[2:-2] AS edges
    FROM monitored_values
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN is_category OR value ISNULL THEN content
        ELSE (1 + len(list_filter(edges, lambda edge: edge < round(value, 10))))::VARCHAR
    END AS bucket
FROM monitored_values JOIN deciles USING (model_name, field)
