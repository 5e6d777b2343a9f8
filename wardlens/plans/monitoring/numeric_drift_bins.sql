-- uses: bucketed_values
WITH binned AS (
    SELECT field AS feature, coalesce(bucket::INTEGER, 0) AS bucket_no, edges, is_reference
    FROM bucketed_values
    WHERE model_name = 'claim' AND field IN (
        'age', 'length_of_stay_hours', 'billed_amount', 'days_since_registration',
        'billing_lag_days'
    )
), bins AS (
    SELECT feature, edges, unnest(range(len(edges) + 2))::INTEGER AS bucket_no
    FROM (SELECT DISTINCT feature, edges FROM binned)
)
SELECT feature, bucket_no,
    if(bucket_no > 1, bins.edges[bucket_no - 1], NULL) AS lower_edge,
    if(bucket_no > 0, bins.edges[bucket_no], NULL) AS upper_edge,
    count(*) FILTER (is_reference) AS reference_rows,
    count(*) FILTER (NOT is_reference) AS current_rows
FROM bins LEFT JOIN binned USING (feature, bucket_no)
GROUP BY ALL
