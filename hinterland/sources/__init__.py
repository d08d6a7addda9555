"""Sources and sinks: raw Parquet tables, CSV in and out, the run workspace."""
