"""Registry of all queries and jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from wardlens.plans import rebuild
from wardlens.plans.delivery import checks, load, merge
from wardlens.plans.features import groups, table, training_frames
from wardlens.plans.governance import incidents, releases
from wardlens.plans.modeling import evaluation, holdout, promotion, training
from wardlens.plans.monitoring import drift, run, validation
from wardlens.plans.performance import past_models
from wardlens.plans.profiling import summaries
from wardlens.plans.reports import export, financial, operational, quality
from wardlens.plans.scoring import audit, deliveries, requests, service
from wardlens.streaming import audit as audit_streams
from wardlens.streaming import intake as intake_streams
from wardlens.streaming import scoring as scoring_streams

_QUERY_FUNCTIONS = (
    # Ingestion
    checks.patient_rows_typed,
    checks.visit_rows_typed,
    checks.bill_rows_typed,
    checks.rule_violation_counts,
    checks.duplicate_keys,
    checks.orphan_references,
    load.delivery_load,
    load.load_csv_delivery,
    load.delivery_quarantine,
    merge.delivery_merge,
    # Reports
    operational.encounters,
    operational.department_kpis,
    operational.top_departments_by_volume,
    operational.top_departments_by_stay,
    operational.high_risk_share_by_department,
    operational.top_doctors_by_high_risk,
    operational.city_patient_flow,
    financial.insurer_kpis,
    financial.top_insurers_by_billed,
    financial.top_insurers_by_rejection,
    financial.payment_delay_by_insurer,
    financial.realization_by_department,
    financial.billed_amount_twentieths,
    financial.high_billed_unapproved,
    financial.high_billed_unapproved_top20,
    financial.portfolio_snapshot,
    quality.visits_without_billing,
    quality.billing_without_visit,
    quality.duplicate_patient_ids,
    quality.invalid_operational_values,
    quality.missing_insurance_visits,
    quality.temporal_anomalies,
    quality.quality_summary,
    quality.integrity_counts,
    export.report_export,
    # Features
    groups.patient_history_features,
    groups.insurer_history_features,
    groups.department_features,
    groups.calendar_features,
    groups.financial_features,
    groups.outlier_categories,
    table.feature_table_build,
    table.train_fitted_model_table,
    table.feature_schema_profile,
    training_frames.risk_training_frame,
    training_frames.claim_training_frame,
    training_frames.claim_interaction_features,
    training_frames.time_split,
    training_frames.class_balance,
    # Data profiling
    summaries.missing_value_summary,
    summaries.numeric_summary,
    summaries.segment_distributions,
    summaries.outlier_summary,
    summaries.outlier_records_sample,
    summaries.temporal_quality_summary,
    summaries.encounter_profile,
    summaries.numeric_quantiles_approx,
    summaries.distinct_patients_approx,
    # Historical model performance
    past_models.confusion_matrix,
    past_models.classification_report,
    past_models.aggregate_metrics,
    past_models.fairness_by_segment,
    past_models.fairness_gaps,
    past_models.model_choice,
    past_models.monthly_labeled_performance,
    # Requests and the prediction log
    requests.request_validation,
    requests.request_features,
    requests.request_feature_hashes,
    audit.audit_log_records,
    audit.audit_log_summary,
    audit.logged_claim_outcomes,
    # Validation and drift
    validation.validation_report,
    validation.top_validation_issues,
    validation.unseen_categories,
    drift.feature_drift_report,
    drift.numeric_drift_bins,
    drift.weekly_feature_drift,
    drift.request_drift,
    drift.prediction_drift,
    drift.retraining_triggers,
    # Scoring and monitoring with saved models
    service.request_scoring,
    service.batch_call_scoring,
    deliveries.delivery_scoring,
    run.monitoring_run,
    incidents.incident_review,
    # Streams
    scoring_streams.request_scoring_stream,
    scoring_streams.daily_request_validation_stream,
    audit_streams.audit_activity_stream,
    intake_streams.visit_intake_stream,
    intake_streams.insurer_history_stream,
    # Model training and governance
    holdout.claim_input_encoding,
    holdout.risk_logistic_predictions,
    holdout.risk_logistic_coefficients,
    holdout.claim_forest_predictions,
    holdout.claim_forest_importance,
    holdout.claim_review_queue,
    evaluation.model_evaluation_run,
    evaluation.model_card,
    releases.version_recall_alarm,
    releases.promotion_gates,
    promotion.retrain_and_promote,
    training.risk_model_training,
    training.claim_model_training,
    # End-to-end pipeline
    rebuild.full_rebuild_run,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query for query in _QUERY_FUNCTIONS
}
