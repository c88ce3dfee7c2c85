"""The shop's ETL jobs, composed from the library's operators.

Each job takes a SparkSession and the source table directory, and returns a DataFrame. Output is
written under ``output_dir``, which defaults to a new directory under the cluster's
``spark.checkpoint.dir``. Jobs that keep state between runs need the same ``output_dir`` each time.
"""

from millrace.plans.cleaning.crm import (
    crm_conversion_losses,
    crm_typed_load,
    merge_duplicate_customers,
    near_duplicate_customers,
    rfm_segments,
)
from millrace.plans.cleaning.customers import (
    clean_customers,
    cleaning_step_impact,
    customer_audit_log,
    customer_error_triage,
    standardize_text_columns,
)
from millrace.plans.cleaning.orders import (
    clean_order_feed,
    clean_orders,
    deduplicate_orders,
    fill_missing_values,
    ordered_gap_fill,
    outliers_iqr,
    outliers_zscore,
)
from millrace.plans.cleaning.products import clean_products, fill_catalog_gaps
from millrace.plans.cleaning.quarantine import quarantine_release
from millrace.plans.cleaning.sales import clean_sales
from millrace.plans.documents.events import (
    approx_trailing_visitors,
    event_document_extract,
    event_type_activity,
)
from millrace.plans.documents.feedback import (
    feedback_document_filter,
    feedback_sentiment_score,
)
from millrace.plans.documents.logs import load_throughput, run_log_summary
from millrace.plans.documents.payments import (
    document_type_conversion,
    payment_document_check,
)
from millrace.plans.extracts.database import (
    active_users_export,
    daily_extract_summary,
    database_query_extract,
    sql_report,
)
from millrace.plans.extracts.incremental import (
    missed_orders_backfill,
    orders_watermark_extract,
    payments_watermark_extract,
)
from millrace.plans.extracts.multi_source import multi_source_extract
from millrace.plans.extracts.user_catalog import (
    user_catalog_merge,
    user_catalog_statistics,
)
from millrace.plans.files.deliveries import (
    csv_header_audit,
    delivery_files_union,
    latest_files_scan,
)
from millrace.plans.files.landing import csv_bad_line_report, file_manifest
from millrace.plans.files.sales import (
    dated_sales_scan,
    file_schema_check,
    file_watermark_filter,
    json_files_scan,
    mixed_format_ingest,
    store_sales_summary,
    workbook_scan,
    zip_archive_scan,
)
from millrace.plans.files.suppliers import supplier_catalog_scan
from millrace.plans.loading.bulk import (
    customer_snapshot_changes,
    customers_insert_if_absent,
    warehouse_customer_load,
    warehouse_order_load,
)
from millrace.plans.loading.daily_run import daily_shop_run
from millrace.plans.loading.dimensions import (
    dim_customers_load,
    dim_date_load,
    dim_products_load,
    dim_time_load,
    dimension_change_history,
    dimension_change_stats,
)
from millrace.plans.loading.facts import fact_feedback_load, fact_orders_load
from millrace.plans.loading.fulfilment import order_fulfilment_load
from millrace.plans.marts.dashboards import (
    customer_order_totals,
    low_stock_alert,
    revenue_as_loaded,
    revenue_by_city,
    sales_leaderboards,
    segment_revenue,
    top_cities,
)
from millrace.plans.marts.kpis import (
    daily_delivery_kpis,
    daily_mart_refresh,
    daily_product_kpis,
    daily_web_kpis,
)
from millrace.plans.marts.orders import daily_analytics_upsert, trailing_kpis
from millrace.plans.marts.panels import warehouse_dashboard
from millrace.plans.reshaping.features import encode_categories, transform_orders
from millrace.plans.reshaping.layouts import (
    order_measures_unpivot,
    orders_pivot,
    orders_with_nested_lines,
)
from millrace.plans.reshaping.summaries import custom_discount_summary, monthly_orders
from millrace.plans.services.landing import raw_response_landing, rest_retry_outcomes
from millrace.plans.services.listings import (
    api_posts_export,
    rest_cursor_extract,
    rest_paged_extract,
)
from millrace.plans.services.weather import weather_summary
from millrace.plans.validation.customers import (
    customer_quality_metrics,
    customer_validation_report,
    format_consistency,
    row_quality_scores,
)
from millrace.plans.validation.monitoring import (
    collection_sizes,
    foreign_key_check,
    quality_alerts,
    quality_history,
    source_column_stats,
    source_freshness,
)
from millrace.plans.validation.orders import (
    order_quality_assessment,
    order_rule_report,
    order_validation_split,
    orphan_orders,
)
from millrace.plans.validation.profiles import (
    approx_event_profile,
    approx_outlier_fences,
    column_profile,
    descriptive_stats,
    value_distribution,
)
from millrace.plans.validation.reconciliation import order_reconciliation
from millrace.plans.validation.sales import sales_quality_report
from millrace.plans.validation.scorecard import quality_scorecard

__all__ = [
    "active_users_export",
    "api_posts_export",
    "approx_event_profile",
    "approx_outlier_fences",
    "approx_trailing_visitors",
    "clean_customers",
    "clean_order_feed",
    "clean_orders",
    "clean_products",
    "clean_sales",
    "cleaning_step_impact",
    "collection_sizes",
    "column_profile",
    "crm_conversion_losses",
    "crm_typed_load",
    "csv_bad_line_report",
    "csv_header_audit",
    "custom_discount_summary",
    "customer_audit_log",
    "customer_error_triage",
    "customer_order_totals",
    "customer_quality_metrics",
    "customer_snapshot_changes",
    "customer_validation_report",
    "customers_insert_if_absent",
    "daily_analytics_upsert",
    "daily_delivery_kpis",
    "daily_extract_summary",
    "daily_mart_refresh",
    "daily_product_kpis",
    "daily_shop_run",
    "daily_web_kpis",
    "database_query_extract",
    "dated_sales_scan",
    "deduplicate_orders",
    "delivery_files_union",
    "descriptive_stats",
    "dim_customers_load",
    "dim_date_load",
    "dim_products_load",
    "dim_time_load",
    "dimension_change_history",
    "dimension_change_stats",
    "document_type_conversion",
    "encode_categories",
    "event_document_extract",
    "event_type_activity",
    "fact_feedback_load",
    "fact_orders_load",
    "feedback_document_filter",
    "feedback_sentiment_score",
    "file_manifest",
    "file_schema_check",
    "file_watermark_filter",
    "fill_catalog_gaps",
    "fill_missing_values",
    "foreign_key_check",
    "format_consistency",
    "json_files_scan",
    "latest_files_scan",
    "load_throughput",
    "low_stock_alert",
    "merge_duplicate_customers",
    "missed_orders_backfill",
    "mixed_format_ingest",
    "monthly_orders",
    "multi_source_extract",
    "near_duplicate_customers",
    "order_fulfilment_load",
    "order_measures_unpivot",
    "order_quality_assessment",
    "order_reconciliation",
    "order_rule_report",
    "order_validation_split",
    "ordered_gap_fill",
    "orders_pivot",
    "orders_watermark_extract",
    "orders_with_nested_lines",
    "orphan_orders",
    "outliers_iqr",
    "outliers_zscore",
    "payment_document_check",
    "payments_watermark_extract",
    "quality_alerts",
    "quality_history",
    "quality_scorecard",
    "quarantine_release",
    "raw_response_landing",
    "rest_cursor_extract",
    "rest_paged_extract",
    "rest_retry_outcomes",
    "revenue_as_loaded",
    "revenue_by_city",
    "rfm_segments",
    "row_quality_scores",
    "run_log_summary",
    "sales_leaderboards",
    "sales_quality_report",
    "segment_revenue",
    "source_column_stats",
    "source_freshness",
    "sql_report",
    "standardize_text_columns",
    "store_sales_summary",
    "supplier_catalog_scan",
    "top_cities",
    "trailing_kpis",
    "transform_orders",
    "user_catalog_merge",
    "user_catalog_statistics",
    "value_distribution",
    "warehouse_customer_load",
    "warehouse_dashboard",
    "warehouse_order_load",
    "weather_summary",
    "workbook_scan",
    "zip_archive_scan",
]
