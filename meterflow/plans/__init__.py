"""Jobs: Silver and Gold refreshes, the end-to-end run and landing checks."""

from meterflow.plans.gold import gold_refresh
from meterflow.plans.pipeline import full_refresh, landing_setup_check
from meterflow.plans.silver import (
    read_silver,
    reload_landing_file,
    silver_named_table,
    silver_path_table,
    silver_refresh,
    silver_rejection_counts,
)
from meterflow.plans.workspace import new_run_dir, shared_root

__all__ = [
    "full_refresh",
    "gold_refresh",
    "landing_setup_check",
    "new_run_dir",
    "read_silver",
    "reload_landing_file",
    "shared_root",
    "silver_named_table",
    "silver_path_table",
    "silver_refresh",
    "silver_rejection_counts",
]
