"""DataFrame-to-DataFrame operators of the trip pipeline."""

from meterflow.operators.aggregates import (
    daily_trip_volume,
    filter_report_month,
    hourly_average_passengers,
    hourly_passengers_all_months,
    monthly_average_amount,
    monthly_trip_duration,
    monthly_vendor_volume,
    monthly_zone_volume,
    source_file_counts,
    total_rows,
)
from meterflow.operators.combine import union_batches
from meterflow.operators.contract import (
    MissingColumnsError,
    contract_projection,
    missing_columns,
    normalize_types,
    require_columns,
    wall_clock_timestamps,
)
from meterflow.operators.manifest import delivery_audit, manifest_reconciliation, present_dataset_names
from meterflow.operators.quality import misplaced_trip_counts, quarantine, rejection_counts
from meterflow.operators.reports import (
    amount_by_month,
    create_hourly_view,
    create_monthly_view,
    hourly_report,
    monthly_report,
    passengers_by_hour,
    trips_by_month,
)
from meterflow.operators.schemas import required_columns_report, schema_drift
from meterflow.operators.validation import (
    calendar_columns,
    classified_batch,
    converted_batch,
    filter_batch_month,
    filter_required_values,
    filter_time_order,
    lineage_columns,
    silver_batch,
    validated_columns,
)

__all__ = [
    "MissingColumnsError",
    "amount_by_month",
    "calendar_columns",
    "classified_batch",
    "contract_projection",
    "converted_batch",
    "create_hourly_view",
    "create_monthly_view",
    "daily_trip_volume",
    "delivery_audit",
    "filter_batch_month",
    "filter_report_month",
    "filter_required_values",
    "filter_time_order",
    "hourly_average_passengers",
    "hourly_passengers_all_months",
    "hourly_report",
    "lineage_columns",
    "manifest_reconciliation",
    "misplaced_trip_counts",
    "missing_columns",
    "monthly_average_amount",
    "monthly_report",
    "monthly_trip_duration",
    "monthly_vendor_volume",
    "monthly_zone_volume",
    "normalize_types",
    "passengers_by_hour",
    "present_dataset_names",
    "quarantine",
    "rejection_counts",
    "require_columns",
    "required_columns_report",
    "schema_drift",
    "silver_batch",
    "source_file_counts",
    "total_rows",
    "trips_by_month",
    "union_batches",
    "validated_columns",
    "wall_clock_timestamps",
]
