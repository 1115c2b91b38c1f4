"""Sources and sinks: source tables, season-scoped Parquet snapshots, CSV export, checks."""
