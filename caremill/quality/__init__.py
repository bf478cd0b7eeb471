"""Data quality check suites, profiling and audits for incoming data."""
