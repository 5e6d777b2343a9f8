-- uses: incumbents, unseen_categories
WITH last_answers AS (
    SELECT * FROM promotion_signoffs
    QUALIFY row_number() OVER (
        PARTITION BY release_id, subject ORDER BY signed_at DESC, signoff_id DESC
    ) = 1
), unmapped AS (
    SELECT coalesce(list_sort(list(field || '=' || category_value)), []) AS unmapped_categories
    FROM unseen_categories
    ANTI JOIN allowed_values ON field_name = field AND allowed_value = category_value
    WHERE field IN (SELECT field_name FROM allowed_values)
), answered AS (
    SELECT model_name, model_version, coalesce(list(subject) FILTER (approved), []) AS approvals
    FROM incumbents LEFT JOIN last_answers USING (release_id)
    GROUP BY ALL
)
SELECT model_name, model_version AS incumbent_version,
    coalesce(array_to_string([
        subject FOR subject IN ['data_science', 'finance', 'governance', 'hospital_operations']
        IF NOT list_contains(approvals, subject)
    ], ','), '') AS missing_approvals,
    unmapped_categories,
    len(unmapped_categories) > 0 AND NOT list_contains(approvals, 'new_categories') AS frozen,
    NOT frozen AND missing_approvals = '' AS may_promote
FROM answered, unmapped
