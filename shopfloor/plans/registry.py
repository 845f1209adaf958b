"""Every runnable query by name, for the command line and the test suite."""

from __future__ import annotations

from shopfloor.plans import accounting, cycle, message_store, orders, reports, shipping, streams

QUERIES = {
    "order_financials": accounting.order_financials,
    "order_statements": accounting.order_statements,
    "ledger_intake": accounting.ledger_intake,
    "tax_summary": accounting.tax_summary,
    "ledger_report_job": accounting.ledger_report_job,
    "latest_status": orders.latest_status,
    "acceptance_queue": orders.acceptance_queue,
    "shippable_orders": orders.shippable_orders,
    "tracking_queue": orders.tracking_queue,
    "order_lines_flat": orders.order_lines_flat,
    "acceptance_requests": orders.acceptance_requests,
    "acceptance_outcomes": orders.acceptance_outcomes,
    "prune_pending": orders.prune_pending,
    "order_doc_validation": orders.order_doc_validation,
    "order_overview": orders.order_overview,
    "shipped_order_import_job": orders.shipped_order_import_job,
    "order_migration_job": orders.order_migration_job,
    "order_acceptance_job": orders.order_acceptance_job,
    "acceptance_history_append": orders.acceptance_history_append,
    "label_requests_xml": shipping.label_requests_xml,
    "label_request_documents": shipping.label_request_documents,
    "label_requests_flat": shipping.label_requests_flat,
    "carrier_responses": shipping.carrier_responses,
    "label_audit": shipping.label_audit,
    "label_outcomes": shipping.label_outcomes,
    "shipment_merge": shipping.shipment_merge,
    "tracking_outcomes": shipping.tracking_outcomes,
    "cancellation_outcomes": shipping.cancellation_outcomes,
    "shipment_cancellation_snapshot": shipping.shipment_cancellation_snapshot,
    "label_artifacts": shipping.label_artifacts,
    "label_creation_job": shipping.label_creation_job,
    "tracking_update_job": shipping.tracking_update_job,
    "parcel_label_job": shipping.parcel_label_job,
    "address_mismatches": shipping.address_mismatches,
    "already_exported": shipping.already_exported,
    "sku_remap": shipping.sku_remap,
    "export_manifest_job": shipping.export_manifest_job,
    "export_label_results_job": shipping.export_label_results_job,
    "message_stream": streams.message_stream,
    "order_queue_stream": streams.order_queue_stream,
    "scan_stream": streams.scan_stream,
    "auto_reply_stream": streams.auto_reply_stream,
    "order_cycle_replay": cycle.order_cycle_replay,
    "workflow_summary": reports.workflow_summary,
    "queue_aging": orders.queue_aging,
    "stalled_orders": orders.stalled_orders,
    "order_timeline": orders.order_timeline,
    "payout_reconciliation_job": accounting.payout_reconciliation_job,
    "carrier_error_summary": shipping.carrier_error_summary,
    "ledger_reconciliation_job": accounting.ledger_reconciliation_job,
    "auto_reply_storage_job": message_store.auto_reply_storage_job,
    "manual_reply_storage_job": message_store.manual_reply_storage_job,
    "message_sync_catch_up_job": message_store.message_sync_catch_up_job,
}
