-- uses: validation_checks
SELECT (row_number() OVER (ORDER BY severity, violation_rate DESC, check_type, field))::INTEGER
        AS issue_rank,
    check_type, field, severity, violation_count, violation_rate
FROM validation_checks
WHERE violation_count > 0
QUALIFY issue_rank <= 12
