"""End-to-end jobs composed from the operators: batch build, refresh, exports."""
