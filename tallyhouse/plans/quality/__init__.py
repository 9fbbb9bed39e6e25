"""Data quality audits and table profiling."""
