"""Sources and sinks: CSV export, the gzip stage, typed CSV loads, staged line files and
warehouse snapshots."""
