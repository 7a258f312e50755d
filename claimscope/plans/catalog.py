"""Every named job of the library, for the command line and the test suite."""

from __future__ import annotations

from claimscope.plans import analyses, enrichment, extract, reports, streams, views

JOBS = {
    "monthly_performance": analyses.monthly_performance,
    "exposure_share": analyses.exposure_share,
    "severity_change": analyses.severity_change,
    "aged_concentration": analyses.aged_concentration,
    "weakest_stage": analyses.weakest_stage,
    "risk_concentration": analyses.risk_concentration,
    "cycle_by_product": analyses.cycle_by_product,
    "complaints_by_sla": analyses.complaints_by_sla,
    "segment_exposure": analyses.segment_exposure,
    "large_loss_exposure": analyses.large_loss_exposure,
    "open_backlog": analyses.open_backlog,
    "handler_scorecard": analyses.handler_scorecard,
    "incurred_rollup": analyses.incurred_rollup,
    "kpis_by_slice": analyses.kpis_by_slice,
    "portfolio_kpis": analyses.portfolio_kpis,
    "selected_metric_value": analyses.selected_metric_value,
    "regional_role_view": analyses.regional_role_view,
    "backlog_by_age_band": analyses.backlog_by_age_band,
    "review_queue_by_slice": enrichment.review_queue_by_slice,
    "review_fairness": enrichment.review_fairness,
    "period_measures_by_attribute": enrichment.period_measures_by_attribute,
    "issue_resolution_log": extract.issue_resolution_log,
    "severity_band": enrichment.severity_band,
    "claim_complexity": enrichment.claim_complexity,
    "prior_claims_count": enrichment.prior_claims_count,
    "censor_dates": enrichment.censor_dates,
    "claim_financials": enrichment.claim_financials,
    "cycle_times": enrichment.cycle_times,
    "sla_compliance_flag": enrichment.sla_compliance_flag,
    "fraud_risk_score": enrichment.fraud_risk_score,
    "referral_flag": enrichment.referral_flag,
    "risk_band": enrichment.risk_band,
    "review_priority": enrichment.review_priority,
    "risk_rank_percentile": enrichment.risk_rank_percentile,
    "enrich_claims": enrichment.enrich_claims,
    "global_risk_rank": enrichment.global_risk_rank,
    "review_queue": enrichment.review_queue,
    "capacity_scenarios": enrichment.capacity_scenarios,
    "review_capacity_measures": enrichment.review_capacity_measures,
    "handler_effectiveness": enrichment.handler_effectiveness,
    "regional_handler_effectiveness": enrichment.regional_handler_effectiveness,
    "claims_to_date": enrichment.claims_to_date,
    "prior_year_comparison": enrichment.prior_year_comparison,
    "rolling_twelve_months": enrichment.rolling_twelve_months,
    "executive_attention": enrichment.executive_attention,
    "claims_by_date_role": enrichment.claims_by_date_role,
    "claims_with_dimensions": enrichment.claims_with_dimensions,
    "slicer_values": enrichment.slicer_values,
    "load_typed_claims": extract.load_typed_claims,
    "infer_column_types": extract.infer_column_types,
    "normalize_claim_labels": extract.normalize_claim_labels,
    "duplicate_claim_counts": extract.duplicate_claim_counts,
    "stage_clean_claims": extract.stage_clean_claims,
    "drop_listed_duplicates": extract.drop_listed_duplicates,
    "apply_manifest_corrections": extract.apply_manifest_corrections,
    "dedupe_first_claim": extract.dedupe_first_claim,
    "restore_labels_from_keys": extract.restore_labels_from_keys,
    "encode_label_keys": extract.encode_label_keys,
    "date_keys_and_durations": extract.date_keys_and_durations,
    "trim_text_columns": extract.trim_text_columns,
    "detect_defects": extract.detect_defects,
    "quarantine_split": extract.quarantine_split,
    "validate_raw_extract": extract.validate_raw_extract,
    "validation_summary": extract.validation_summary,
    "claims_gate_report": extract.claims_gate_report,
    "build_claims_star": extract.build_claims_star,
    "portfolio_metrics": extract.portfolio_metrics,
    "qa_dataset_checks": extract.qa_dataset_checks,
    "claims_refresh_run": extract.claims_refresh_run,
    "issues_in_context": extract.issues_in_context,
    "data_quality_measures": extract.data_quality_measures,
    "audit_fact": extract.audit_fact,
    "check_constraints": extract.check_constraints,
    "orphan_keys": extract.orphan_keys,
    "table_fingerprint": extract.table_fingerprint,
    "column_profile": extract.column_profile,
    "scan_sensitive_text": extract.scan_sensitive_text,
    "executive_page": reports.executive_page,
    "operations_page": reports.operations_page,
    "risk_review_page": reports.risk_review_page,
    "financial_page": reports.financial_page,
    "regional_page": reports.regional_page,
    "handler_page": reports.handler_page,
    "root_cause_page": reports.root_cause_page,
    "data_quality_page": reports.data_quality_page,
    "approx_percentiles": reports.approx_percentiles,
    "inject_defects": extract.inject_defects,
    "portfolio_findings": extract.portfolio_findings,
    "reconcile_metrics": extract.reconcile_metrics,
    "stream_detect_defects": streams.stream_detect_defects,
    "stream_quarantine_split": streams.stream_quarantine_split,
    "stream_load_typed_claims": streams.stream_load_typed_claims,
    "model_measures": reports.model_measures,
    "regional_extract": extract.regional_extract,
    "sql_analysis_views": views.sql_analysis_views,
}
