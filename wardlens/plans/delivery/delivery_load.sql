-- uses: load_outcomes
SELECT table_name, table_name || '.csv' AS source_file, count(*) AS raw_rows,
    count(*) FILTER (reason = 'invalid') AS invalid_rows,
    count(*) FILTER (reason = 'repeated') AS repeated_rows,
    count(*) FILTER (reason = 'conflicting') AS conflicting_rows,
    count(*) FILTER (reason = 'orphan') AS orphan_rows,
    count(*) FILTER (reason ISNULL) AS loaded_rows
FROM load_outcomes
GROUP BY ALL
