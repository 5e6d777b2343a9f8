-- uses: monitored_values
SELECT field, content AS category_value, count(*) AS current_rows
FROM monitored_values
WHERE model_name = 'claim' AND is_category AND content NOTNULL
GROUP BY ALL
HAVING NOT bool_or(is_reference)
