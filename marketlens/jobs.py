"""The job catalogue: every runnable job by name.

Each job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame. Jobs that need an external service (a model, the weather
service) take a callable and are run from Python, not from this catalogue.
"""

from __future__ import annotations

from marketlens.plans import cleaning, dashboard, feed, ingest, orders, quality, samples, updates, verdicts

JOBS = {
    # cleaning
    "clean_customers": cleaning.clean_customers,
    "clean_orders_batch": cleaning.clean_orders_batch,
    "clean_orders_upload": cleaning.clean_orders_upload,
    "clean_items": cleaning.clean_items,
    "clean_payments": cleaning.clean_payments,
    # reports
    "customer_order_payments": dashboard.customer_order_payments,
    "order_payment_rows": dashboard.order_payment_rows,
    "filter_delivered": dashboard.filter_delivered,
    "filter_since_year": dashboard.filter_since_year,
    "revenue_by_state": dashboard.revenue_by_state,
    "top_states": dashboard.top_states,
    "order_status_counts": dashboard.order_status_counts,
    "order_status_share": dashboard.order_status_share,
    "payment_type_summary": dashboard.payment_type_summary,
    "payment_type_share": dashboard.payment_type_share,
    "monthly_trend": dashboard.monthly_trend,
    "approx_monthly_distinct_orders": dashboard.approx_monthly_distinct_orders,
    "kpi_total_orders": dashboard.kpi_total_orders,
    "kpi_unique_customers": dashboard.kpi_unique_customers,
    "kpi_total_revenue": dashboard.kpi_total_revenue,
    "kpi_unique_sellers": dashboard.kpi_unique_sellers,
    "kpi_overview": dashboard.kpi_overview,
    "approx_unique_customers": dashboard.approx_unique_customers,
    "approx_unique_sellers": dashboard.approx_unique_sellers,
    "top_sellers": dashboard.top_sellers,
    "seller_revenue_by_month": dashboard.seller_revenue_by_month,
    "delivery_delay_by_state": dashboard.delivery_delay_by_state,
    "customer_repeat_rate": dashboard.customer_repeat_rate,
    "payment_installment_profile": dashboard.payment_installment_profile,
    "seller_delivery_performance": dashboard.seller_delivery_performance,
    # order analysis
    "order_facts": orders.order_facts,
    "payment_mismatches": orders.payment_mismatches,
    "products_bought_together": orders.products_bought_together,
    "customer_cohorts": orders.customer_cohorts,
    "state_seller_flows": orders.state_seller_flows,
    "standard_city_names": orders.standard_city_names,
    "mixed_format_orders": orders.mixed_format_orders,
    # quality
    "rule_score": quality.rule_score,
    "rule_violation_counts": quality.rule_violation_counts,
    "sampled_rule_score": quality.sampled_rule_score,
    "duplicate_profile": quality.duplicate_profile,
    "null_profile": quality.null_profile,
    "schema_check": quality.schema_check,
    "email_validity": quality.email_validity,
    "invalid_email_count": quality.invalid_email_count,
    "quality_report": quality.quality_report,
    # model verdicts
    "parse_verdict": verdicts.parse_verdict,
    "quality_gate": verdicts.quality_gate,
    "verdict_labels": verdicts.verdict_labels,
    "validation_log": verdicts.validation_log,
    "validation_sample": samples.validation_sample,
    "sample_records_json": samples.sample_records_json,
    # generation
    "synthetic_customers_generate": samples.synthetic_customers_generate,
    "inject_duplicates": samples.inject_duplicates,
    "corrupt_emails": samples.corrupt_emails,
    # loads
    "batch_ingest": ingest.batch_ingest,
    "upload_ingest": ingest.upload_ingest,
    "synthetic_ingest": ingest.synthetic_ingest,
    "replace_tables": ingest.replace_export_tables,
    "summary_report": ingest.summary_report,
    "failure_log": ingest.gate_failure_log,
    "refresh_all": ingest.refresh_all,
    "quarantine_load": updates.quarantine_load,
    # weather feed
    "feed_accept": feed.feed_accept,
    "feed_flatten": feed.feed_flatten,
    "feed_log": feed.feed_log,
    "feed_recent": feed.feed_recent,
    "feed_latest": feed.feed_latest,
    "feed_health_by_location": feed.feed_health_by_location,
    "feed_gaps_by_location": feed.feed_gaps_by_location,
    "feed_stream": feed.feed_stream,
    "feed_unique_stream": feed.feed_unique_stream,
    "feed_latest_stream": feed.feed_latest_stream,
    "feed_daily_stream": feed.feed_daily_stream,
}
