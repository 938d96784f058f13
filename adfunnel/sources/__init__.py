"""Reading tables and writing day-partitioned tables."""

from adfunnel.sources.sinks import (
    clear_days,
    day_row_counts,
    spread_within_days,
    write_day_partitions,
)
from adfunnel.sources.tables import (
    read_customer_history,
    read_session_log,
    read_stage_codes,
    read_table,
    scan_projected,
    table_path,
)

__all__ = [
    "clear_days",
    "day_row_counts",
    "spread_within_days",
    "write_day_partitions",
    "read_customer_history",
    "read_session_log",
    "read_stage_codes",
    "read_table",
    "scan_projected",
    "table_path",
]
