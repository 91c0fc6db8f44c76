"""Readers and writers: trip files with schema drift, stage tables, CSV reports."""

from zonefare.sources.trips import (
    REQUIRED_COLUMNS,
    TRIP_COLUMNS,
    TripSource,
    monthly_sources,
    read_monthly_trips,
    read_trip_file,
    schema_drift_report,
)
from zonefare.sources.tables import (
    export_csv,
    read_table,
    table_exists,
    write_table,
)

__all__ = [
    "REQUIRED_COLUMNS",
    "TRIP_COLUMNS",
    "TripSource",
    "monthly_sources",
    "read_monthly_trips",
    "read_trip_file",
    "schema_drift_report",
    "export_csv",
    "read_table",
    "table_exists",
    "write_table",
]
