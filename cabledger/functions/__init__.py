"""Column expressions for timestamps, geometry, money, statistics, CSV parsing and file paths."""
