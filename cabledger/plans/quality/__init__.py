"""Jobs that profile the trip tables and report data quality issues."""
