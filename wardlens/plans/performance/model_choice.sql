-- uses: aggregate_metrics
SELECT model_name, logistic.macro_f1 AS logistic_macro_f1, forest.macro_f1 AS forest_macro_f1,
    logistic.business_recall AS logistic_business_recall,
    forest.business_recall AS forest_business_recall,
    CASE
        WHEN round(forest_macro_f1 - logistic_macro_f1, 6) <= 0.01
            AND logistic_business_recall > forest_business_recall THEN logistic.algorithm
        WHEN forest_macro_f1 >= logistic_macro_f1 THEN forest.algorithm
        ELSE logistic.algorithm
    END AS selected_algorithm
FROM aggregate_metrics logistic JOIN aggregate_metrics forest USING (model_name)
WHERE logistic.algorithm = 'logistic_regression' AND forest.algorithm = 'random_forest'
