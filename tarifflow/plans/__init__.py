"""Report extracts, the report run and the monitoring views."""
