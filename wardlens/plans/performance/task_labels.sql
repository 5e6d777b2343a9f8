-- Each task's labels and its business class.
SELECT 'risk' AS model_name, unnest(['Low', 'Medium', 'High']) AS label, 'High' AS business_class
UNION ALL SELECT 'claim', unnest(['Paid', 'Pending', 'Rejected']), 'Rejected'
