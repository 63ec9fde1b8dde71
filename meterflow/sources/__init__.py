"""Sources and sinks: landing datasets, listings and published tables."""

from meterflow.sources.landing import (
    EXPECTED_MONTHS,
    LandingArea,
    MissingLandingFilesError,
    monthly_ingest,
    months_between,
    parquet_scan,
)
from meterflow.sources.listing import list_landing, read_listing
from meterflow.sources.tables import (
    TableLocation,
    ensure_namespaces,
    materialize,
    overwrite,
    read_table,
    replace_partition,
)

__all__ = [
    "EXPECTED_MONTHS",
    "LandingArea",
    "MissingLandingFilesError",
    "TableLocation",
    "ensure_namespaces",
    "list_landing",
    "materialize",
    "monthly_ingest",
    "months_between",
    "overwrite",
    "parquet_scan",
    "read_listing",
    "read_table",
    "replace_partition",
]
