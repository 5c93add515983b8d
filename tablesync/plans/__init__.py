"""The retail jobs, each ``job(spark, base_dir) -> DataFrame`` over a folder of feeds."""

from tablesync.plans import case_upkeep, cases, history, layout, models, products, receipts, reports, sales, shelves, validation

#: Jobs that read only the feeds in ``base_dir`` (and the shared scratch folder for staging).
JOBS = {
    "products_cdc_merge": products.products_cdc_merge,
    "products_upsert": products.products_upsert,
    "products_insert_ignore": products.products_insert_ignore,
    "products_delete_feed": products.products_delete_feed,
    "products_update_prices": products.products_update_prices,
    "products_computed_insert": products.products_computed_insert,
    "products_feed_latest": products.products_feed_latest,
    "products_replay_by_day": products.products_replay_by_day,
    "products_script_export": products.products_script_export,
    "sync_reconcile": products.sync_reconcile,
    "sync_reconcile_by_ranges": products.sync_reconcile_by_ranges,
    "products_history": history.products_history,
    "receipts_list_price_asof": history.receipts_list_price_asof,
    "availability_by_shop_day": shelves.availability_by_shop_day,
    "price_labels_insert": shelves.price_labels_insert,
    "cases_close_from_checks": cases.cases_close_from_checks,
    "checks_orphan_report": cases.checks_orphan_report,
    "lost_sales_by_shop_month": cases.lost_sales_by_shop_month,
    "cases_lost_sales_from_tills": sales.cases_lost_sales_from_tills,
    "cases_open_from_sales": sales.cases_open_from_sales,
    "sales_summary_by_rounds": sales.sales_summary_by_rounds,
    "cases_close_by_sales": case_upkeep.cases_close_by_sales,
    "cases_merge_overlapping": case_upkeep.cases_merge_overlapping,
    "cases_archive_closed": case_upkeep.cases_archive_closed,
    "cases_close_in_buckets": layout.cases_close_in_buckets,
    "sales_report_subtotals": reports.sales_report_subtotals,
    "case_duration_model": models.case_duration_model,
    "stockout_risk_model": models.stockout_risk_model,
    "conform_columns": validation.conform_columns,
    "drop_null_rows": validation.drop_null_rows,
    "dedupe_any": validation.dedupe_any,
    "dedupe_rows": validation.dedupe_rows,
    "null_temporal_check": validation.null_temporal_check,
    "null_column_report": validation.null_column_report,
    "fill_type_defaults": validation.fill_type_defaults,
    "coerce_columnar_types": validation.coerce_columnar_types,
    "columnar_table_definition": validation.columnar_table_definition,
    "schema_compare": validation.schema_compare,
    "checks_render_statements": validation.checks_render_statements,
    "late_lines_by_day": validation.late_lines_by_day,
    "partition_bounds_estimate": validation.partition_bounds_estimate,
    "approx_distinct_plu_per_shop": validation.approx_distinct_plu_per_shop,
    "sample_rows_check": validation.sample_rows_check,
    "columnar_layout": layout.columnar_layout,
    "receipts_columnar_append": receipts.receipts_columnar_append,
    "receipts_columnar_create": receipts.receipts_columnar_create,
    "receipts_clean_load": receipts.receipts_clean_load,
    "receipts_quarantine": receipts.receipts_quarantine,
}
