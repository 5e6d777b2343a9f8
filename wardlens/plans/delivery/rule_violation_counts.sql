-- uses: delivered_cells
SELECT table_name, field_name, count(*) AS row_count,
    count(*) FILTER (fault = 'missing') AS missing_count,
    count(*) FILTER (fault = 'unreadable') AS unreadable_count,
    count(*) FILTER (fault = 'out_of_limits') AS out_of_limits_count
FROM delivered_cells
GROUP BY ALL
